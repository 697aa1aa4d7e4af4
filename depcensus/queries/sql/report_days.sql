-- The 30 days that end on the report day, each with its 00:00 in epoch seconds.
SELECT DATE '2016-06-30' - back::INT AS usage_date, epoch(usage_date)::BIGINT AS midnight
FROM range(30) days(back)
