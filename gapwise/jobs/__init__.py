"""Table-level jobs: each takes ``(spark, data_dir)``, reads the named Parquet tables of that
folder (``subject_lines``, ``draft_subjects``, ``word_picks``, ``hint_lists``, ``accounts``) and returns a
DataFrame. They are the entry points a scheduler runs; the work is in ``operators`` and
``plans``."""
