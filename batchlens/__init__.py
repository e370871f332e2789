"""batchlens: batch jobs over logs, text lines, score sheets and wide-column cells, built on Spark DataFrames.

Every operator is a plain function from DataFrames (and column names or thresholds) to a DataFrame, so
Catalyst sees the whole plan: filters and projections reach the Parquet scan, aggregates run partially
before each shuffle, and nothing is collected to the driver except small, size-bounded facts such as a
filter's bit count.

Subpackages:

* ``functions`` - column expressions shared by the operators (Java-style field splitting, strict number
  and date parsing, byte encodings).
* ``sources`` - text, key-file, JDBC and file-listing inputs, and the text sinks the jobs write.
* ``operators`` - the reusable transformations (parsing, counting, streaks, ranking, skew handling,
  membership filters, cell tables, positions).
* ``plans`` - named end-to-end jobs that bind operators to a folder of Parquet tables.
* ``streaming`` - the restartable Structured Streaming versions of the counting jobs.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
