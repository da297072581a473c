"""Plans: the named jobs of the library.

Each job is a function of ``(spark, data_dir)`` that reads the retail
tables of ``data_dir`` and returns a DataFrame. Where the result can be
stated in SQL, the module beside the job holds that SQL as a constant named
for what it computes; it runs in DuckDB over views named after the tables
and serves as an independent check of the Spark job.
"""
