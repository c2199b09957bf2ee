"""Runnable jobs and named queries over a folder of the service's tables.

Every query function takes ``(spark, base_dir)``, where ``base_dir`` holds the
raw tables as ``<name>.parquet``, and returns a DataFrame.  Jobs that write
(snapshots, delivery logs, the article store, CSV files) put their output in
folders passed in by the caller or, for the query forms, in a fresh folder
below the cluster's checkpoint folder.
"""
