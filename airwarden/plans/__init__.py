"""Built-in queries over a data directory, each a function of `(spark, data_dir)`.

Each query applies the library's jobs and reports to the directory's tables. A query that runs a
job creates a new directory for it under `spark.checkpoint.dir` and returns the job's output.
Most queries have an accompanying `.sql` file with the equivalent DuckDB query.
"""
