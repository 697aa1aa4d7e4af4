"""DuckDB SQL reference implementations of the queries that do not use a trained model."""

from depcensus.llm.queries import URL_RULES
from depcensus.llm.url_filter import UNWANTED_HOST_WORDS

EXACT_DUPLICATES_SQL = """
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
  doc_id = max(doc_id) OVER copies AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW copies AS (PARTITION BY coalesce(text, ''))
"""

URL_VERDICTS_SQL = f"""
WITH rules(verdict, host, path) AS (
  VALUES {", ".join(map(repr, URL_RULES))}
), urls AS (
  SELECT page_id,
    translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
      'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
    regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
  FROM pages
)
SELECT page_id, urls.host, urls.path, rules.host || rules.path AS rule,
  coalesce(rules.verdict, if(
    list_has_any(regexp_split_to_array(urls.host, '[.-]'), {list(UNWANTED_HOST_WORDS)}),
    'block', 'allow')) AS verdict
FROM urls
LEFT JOIN rules
  ON ends_with('.' || urls.host, '.' || rules.host) AND starts_with(urls.path, rules.path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rules.host || rules.path) DESC) = 1
"""
