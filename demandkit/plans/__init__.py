"""Job entry points. Each takes (spark, data_dir), reads its inputs there and returns a DataFrame.

Jobs that write tables also take `output_dir`. If it is omitted, they write to a new location under
the shared directory configured by `spark.checkpoint.dir`.
"""
