"""DuckDB statements that restate the vocabulary jobs over the same tables."""

VOCABULARY_LINES_SQL = """
SELECT list_name, line_no,
       CASE WHEN list_name IN ('birds', 'shortbirds') THEN 'bird' WHEN list_name = 'parks' THEN 'park' END AS category, term
FROM vocab_terms
"""

VOCABULARY_SUMMARY_SQL = """
SELECT list_name, count(*) AS lines, count(t) AS terms, count(DISTINCT t) AS distinct_terms,
       count(DISTINCT lower(t)) AS distinct_ci, array_to_string(list_sort(list_distinct(list(t))), ', ') AS names
FROM (SELECT list_name, nullif(trim(term), '') AS t FROM vocab_terms) GROUP BY list_name
"""

SEARCH_REQUEST_PLAN_SQL = """
SELECT CASE list_name WHEN 'birds' THEN 'bird' ELSE 'park' END AS category, line_no, trim(term) AS term,
       CAST(r.s AS INTEGER) AS start,
       'v=1.0&q=' || replace(url_encode(trim(term)), '%20', '+') || '&start=' || r.s AS params
FROM vocab_terms, range(0, 60, 4) r(s)
WHERE list_name IN ('birds', 'parks') AND trim(term) <> ''
UNION ALL
SELECT 'gallery', NULL, NULL, CAST(r.s AS INTEGER), CASE WHEN r.s = 0 THEN 'main' ELSE 'main/start-' || r.s END
FROM range(0, 1096, 15) r(s)
"""

OUTSTANDING_REQUESTS_SQL = """
WITH planned AS (
  SELECT DISTINCT CASE list_name WHEN 'birds' THEN 'bird' ELSE 'park' END AS category, trim(term) AS term, CAST(r.s AS INTEGER) AS start,
         'v=1.0&q=' || replace(url_encode(trim(term)), '%20', '+') || '&start=' || r.s AS params
  FROM vocab_terms, range(0, 60, 4) r(s) WHERE list_name IN ('birds', 'parks') AND trim(term) <> ''
), tries AS (
  SELECT category, url_decode(replace(regexp_extract(params, '(^|&)q=([^&]*)', 2), '+', ' ')) AS term,
         TRY_CAST(regexp_extract(params, '(^|&)start=([^&]*)', 2) AS INTEGER) AS start, count(*) AS attempts, max(fetched_at) AS last_attempt,
         bool_or(coalesce(json_type(CASE WHEN json_valid(body) THEN body END, '$.responseData') <> 'NULL', false)) AS answered
  FROM responses WHERE service = 'image_search' GROUP BY ALL
)
SELECT p.*, coalesce(t.attempts, 0) AS attempts, t.last_attempt FROM planned p LEFT JOIN tries t USING (category, term, start)
WHERE NOT coalesce(t.answered, false)
"""

ORACLE_SQL = {
}
