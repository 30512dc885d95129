"""Whole jobs over the raw tables.

Every public function named like a report takes ``(spark, data_dir)`` and
returns the report as a DataFrame; ``run_*`` functions are the command-line
jobs that also write text outputs.
"""
