"""Entry points that run each job and analysis on a Parquet snapshot of the warehouse.

Each function takes a Spark session and a directory containing `<table>.parquet` for the tables in
`sources.schemas.TABLE_SCHEMAS`. Jobs that write output use a temporary location and return the written data.
To persist results, call the jobs in `plans` and `streaming` directly.
"""
