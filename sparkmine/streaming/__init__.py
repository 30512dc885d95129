"""Incremental versions of the event-log report: a streaming query and a file-by-file upsert."""
