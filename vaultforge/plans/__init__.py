"""Jobs and queries over tables stored as ``<tables_dir>/<name>.parquet``.

Every public function here takes ``(spark, tables_dir)`` and returns a DataFrame.
Jobs that write tables write them under the session's shared folder
(``spark.checkpoint.dir``), never into ``tables_dir``.
"""
