SELECT query_string, count(*) AS searches, max(searched_at) AS last_searched_at
FROM (
  SELECT search_id, searched_at, string_agg('id=' || id, '&' ORDER BY id_no) AS query_string
  FROM search_pieces
  GROUP BY ALL
)
GROUP BY query_string
