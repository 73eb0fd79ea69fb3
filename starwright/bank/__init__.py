"""A retail bank's warehouse, built from the library's operators.

Every job takes a Spark session and the raw feed directory, and returns a DataFrame. Jobs that write
tables also take a `target` directory, which defaults to a new one under `spark.checkpoint.dir`.
"""
