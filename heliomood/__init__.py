"""heliomood: how the mood of timestamped posts moves with time and the weather, on Spark.

Every operator takes and returns DataFrames. Sub-packages:

* ``sources``   readers and writers of landed post files, station files and resource tables
* ``functions`` Column-level building blocks (date parsing, tokenising, p-values)
* ``operators`` table-level operators (sentiment, time series, statistics, text, vectors, graphs)
* ``plans``     the jobs, one function of ``(spark, tables_dir)`` per job
* ``streaming`` incremental versions of the ingest and hourly jobs
"""

__version__ = "0.1.0"
