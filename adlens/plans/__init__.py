"""Named jobs over a folder of Parquet tables (``<dir>/<table>.parquet``).

Each function in ``adlens.plans.queries`` takes ``(spark, base_dir)`` and
returns a DataFrame; ``adlens.plans.jobs`` holds the jobs that also write
their results to sinks.
"""
