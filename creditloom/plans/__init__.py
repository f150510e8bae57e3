"""Named queries: functions that take a SparkSession and an input directory and return a DataFrame.

They compose the operators and jobs over the lender's tables. A query that runs a job writes to a
new directory under ``spark.checkpoint.dir``; call the job directly to choose the output directory.

Each module has a companion ``*_sql`` module with reference implementations in plain DuckDB SQL.
These favour clarity over scalability, and the tests validate the queries against them.
"""
