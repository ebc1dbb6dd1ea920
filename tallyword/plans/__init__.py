"""Runnable batch jobs.

Each job takes a SparkSession and the input table directory, and returns a DataFrame. Jobs that write tables also take
`out_dir`, which defaults to a new directory under `spark.checkpoint.dir`. Pass the same directory again to resume.

The `sql` directories hold a DuckDB reference query for each job with an exact result. Tests compare the jobs to these.
"""
