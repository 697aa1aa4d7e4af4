-- One row per entry of every document's dependency list, whether or not it is named.
SELECT package, entry.name AS dependency, entry.usage AS usage
FROM (SELECT name AS package, unnest(dependencies) AS entry FROM package_docs)
