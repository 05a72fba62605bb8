"""Batch jobs.

Each module defines DataFrame transformations and jobs that apply them to the input tables. Jobs
are called as ``job(spark, data_dir)``. Jobs that write data also accept an ``output`` folder,
which defaults to a new folder in shared storage.
"""

import datetime as dt

# Date of the warehouse's initial load, and the default run date for jobs.
FIRST_RUN_DATE = dt.date(2023, 7, 17)

# Default time zone for the stores' business day boundaries.
BUSINESS_TIME_ZONE = "Asia/Jakarta"
