SELECT * FROM ingest_usage WHERE usage_date > DATE '2016-06-30' - 3
