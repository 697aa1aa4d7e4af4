"""Named queries: functions of (spark, data_dir) that run a job or a report on a data directory.

The directory contains the tables in `depcensus.schemas.TABLES`. Queries write any output to a new
work directory and never modify their input.
"""
