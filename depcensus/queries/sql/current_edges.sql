-- The edges that are valid on the report day.
SELECT * FROM graph_edges
WHERE valid_from <= epoch(DATE '2016-06-30')
  AND (valid_to IS NULL OR epoch(DATE '2016-06-30') < valid_to)
