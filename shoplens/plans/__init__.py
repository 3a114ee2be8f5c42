"""Jobs over a folder of input tables: each takes ``(spark, data_dir)``.

``data_dir`` holds ``behavior_log.parquet`` (and, for the import and feed
jobs, ``behavior_lines.parquet`` and ``behavior_feed.parquet``).  Report jobs
build the clean log lazily in the same plan; ``load_clean_log`` publishes it
as a table for repeated use.
"""
