"""tessera: DataFrame jobs for text ranking, Q&A clustering, time-use surveys,
climate maps, post feeds, set algebra, word lists, image filters and state search.

Every job is a composition of Spark's built-in expressions, joins, aggregates and
windows, so that Catalyst plans it and the executors run it.

Layout:

* ``sources``   -- readers that validate raw tables and split off a quarantine
* ``functions`` -- column expressions (station keys, distances, colours, ...)
* ``operators`` -- ``DataFrame -> DataFrame`` building blocks
* ``plans``     -- end-to-end jobs taking ``(spark, tables_dir)``
* ``streaming`` -- Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"
