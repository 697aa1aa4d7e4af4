WITH users AS (
  SELECT DISTINCT translate(lower(dependency), ' -', '') AS library, repo, coalesce(stars, 0) AS stars
  FROM dependencies_as_of LEFT JOIN repo_metadata USING (repo)
  WHERE as_of = DATE '2016-06-30' AND is_fork IS NOT TRUE
)
SELECT library, count(*) AS repo_count, sum(stars)::BIGINT AS total_stars,
  first(repo ORDER BY stars DESC, repo) AS top_repo
FROM users
GROUP BY library
