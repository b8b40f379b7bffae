"""Incremental and streaming jobs: running counts, daily finalisation and report upserts."""
