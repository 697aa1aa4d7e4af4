WITH marked AS (
  SELECT *, valid_from IS DISTINCT FROM
    lag(valid_to) OVER (PARTITION BY package, dependency ORDER BY valid_from) AS begins
  FROM graph_edges
), numbered AS (
  SELECT *, sum(begins::INT) OVER (PARTITION BY package, dependency ORDER BY valid_from) AS spell_no
  FROM marked
), all_spells AS (
  SELECT dst_key AS library, epoch(DATE '2016-06-30')::BIGINT AS cutoff,
    min(valid_from) AS began, last(valid_to ORDER BY valid_from) AS closed
  FROM numbered
  GROUP BY package, dependency, dst_key, spell_no
), lengths AS (
  SELECT library, (least(closed, cutoff) - began) // 86400 AS lasted,
    count(*) AS total, count(*) FILTER (closed <= cutoff) AS ended
  FROM all_spells
  WHERE began < cutoff
  GROUP BY ALL
), steps AS (
  SELECT *, 1 - ended / sum(total) OVER (PARTITION BY library ORDER BY lasted DESC) AS kept
  FROM lengths
)
SELECT library, horizon_days, sum(total)::BIGINT AS spells, sum(ended)::BIGINT AS ended_spells,
  coalesce(product(kept) FILTER (lasted <= horizon_days), 1) AS survival
FROM (SELECT *, unnest([90, 365, 730]) AS horizon_days FROM steps)
GROUP BY ALL
HAVING spells >= 10
