"""Entry points: one function per named query, each taking ``(spark, folder)``
where ``folder`` holds the landed and stored tables as ``<name>.parquet``.

Jobs that write (raw zone, warehouse loads, streams) work in a fresh folder
under the session's shared folder (``spark.checkpoint.dir``); the tables in
``folder`` are only read.
"""
