"""End-to-end jobs.  Each takes ``(spark, tables_dir)`` plus keyword
parameters, reads the raw tables it needs and returns a DataFrame."""
