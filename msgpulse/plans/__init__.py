"""Jobs: read export tables from a folder, compose operators, return or store results.

Every job takes ``(spark, base_dir)`` where ``base_dir`` holds the export
tables as ``<name>.parquet``; optional keyword parameters default to the
reporting defaults."""
