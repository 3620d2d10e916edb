"""DuckDB statements that restate the image-search hit jobs over the same tables."""

SEARCH_HITS_CTE = r"""
WITH searches AS (
  SELECT response_id, category, fetched_at,
         url_decode(replace(regexp_extract(params, '(^|&)q=([^&]*)', 2), '+', ' ')) AS query,
         TRY_CAST(regexp_extract(params, '(^|&)start=([^&]*)', 2) AS INTEGER) AS start,
         CASE WHEN json_valid(body) THEN body END AS j
  FROM responses WHERE service = 'image_search'
), occurrences AS (
  SELECT response_id, category, fetched_at, query, start, pos,
         json_extract_string(j, '$.responseData.results[' || pos || '].unescapedUrl') AS url,
         json_extract_string(j, '$.responseData.results[' || pos || '].titleNoFormatting') AS title,
         TRY_CAST(json_extract_string(j, '$.responseData.results[' || pos || '].width') AS INTEGER) AS width,
         TRY_CAST(json_extract_string(j, '$.responseData.results[' || pos || '].height') AS INTEGER) AS height
  FROM (SELECT *, CAST(unnest(range(CAST(json_array_length(j, '$.responseData.results') AS BIGINT))) AS INTEGER) AS pos
        FROM searches WHERE j IS NOT NULL AND json_type(j, '$.responseData.results') = 'ARRAY')
), hits AS (
  SELECT category, query, url,
         (list(title ORDER BY fetched_at, response_id))[1] AS title,
         (list(width ORDER BY fetched_at, response_id))[1] AS width,
         (list(height ORDER BY fetched_at, response_id))[1] AS height,
         (list(start ORDER BY fetched_at, response_id))[1] AS start,
         (list(pos ORDER BY fetched_at, response_id))[1] AS pos,
         min(fetched_at) AS first_fetched_at
  FROM occurrences WHERE url IS NOT NULL GROUP BY category, query, url
)
"""

SEARCH_HITS_SQL = SEARCH_HITS_CTE + """
SELECT * FROM hits
"""

HIT_FILE_NAMES_SQL = SEARCH_HITS_CTE + r"""
SELECT category, query, url,
       regexp_replace(query, '[/\\]', '', 'g') || '-' || start || '-' || regexp_replace(title, '[/\\]', '', 'g') AS file_name
FROM hits
"""

CONFLICTING_HITS_SQL = SEARCH_HITS_CTE + """
SELECT url, count(DISTINCT (category, query)) AS queries, list_sort(list_distinct(list(category))) AS categories,
       list_contains(list(category), 'bird') AND list_contains(list(category), 'park') AS cross_class
FROM hits GROUP BY url HAVING count(DISTINCT (category, query)) >= 2
"""

ORACLE_SQL = {
}
