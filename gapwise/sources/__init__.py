"""Reading inputs and storing models and reports."""
