"""Compositions of operators into training, scoring, analysis and evaluation plans."""
