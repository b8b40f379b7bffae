"""DataFrame -> DataFrame operators; each works with ``df.transform`` and keeps other columns."""
