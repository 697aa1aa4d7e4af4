WITH series AS (
  SELECT package_id AS id, list(usage_date::VARCHAR ORDER BY usage_date) AS dates,
    list(usage_count ORDER BY usage_date) AS counts
  FROM stored_usage
  GROUP BY package_id
)
SELECT search_id, id_no, id, {'dates': coalesce(dates, []), 'usage': coalesce(counts, [])} AS stats
FROM search_pieces LEFT JOIN series USING (id)
