"""Named end-to-end jobs.

Each job is a function ``(spark, data_dir) -> DataFrame`` that reads the Parquet tables stored under
``data_dir`` (``<data_dir>/<table>.parquet``), runs the operators, writes the job's side outputs
(text files, quarantines, cell tables) into a fresh folder below the session's shared checkpoint
folder, and returns its result. Where a result can be stated in SQL, the SQL sits beside the job as a
``*_SQL`` constant over views named after the tables; the tests compare the two.
"""
