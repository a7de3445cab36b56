"""Whole jobs and reports.

Every public function here takes ``(spark, data_dir)``: ``data_dir`` holds the
landed tables as ``<name>.parquet``. The functions compose operators and
return a DataFrame; jobs with side effects (appends, outboxes, rewrites) do
their writes before returning the report.
"""
