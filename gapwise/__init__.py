"""gapwise: a Spark-native fill-in-the-blank word model for short texts such as subject lines.

It learns from a corpus which words fit between their neighbours (add-k smoothed n-gram counts
with the centre word masked) and suggests alternative wording for whole tables of drafts.
Everything runs as Spark DataFrame plans; see README.md for the job catalogue.
"""

from gapwise.params import ModelParams

__all__ = ["ModelParams"]
