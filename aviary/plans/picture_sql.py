"""DuckDB statements that restate the picture jobs over the same tables."""

from aviary.plans.catalog_sql import PHOTO_CATALOG_CTE
from aviary.plans.feature_sql import LABELLED_LINES_CTE

TRAINING_EXAMPLES_CTE = LABELLED_LINES_CTE + r""", reviewed AS (
  SELECT regexp_replace(image_key, '\.[^.]*$', '') AS name, arg_max(clean, (reviewed_at, review_id)) AS clean
  FROM image_reviews GROUP BY 1
), examples AS (
  SELECT key, copies, split, outcome, CASE WHEN outcome = 'used' THEN label END AS label, CASE WHEN outcome = 'used' THEN features END AS features
  FROM (SELECT s.*, CASE WHEN labels = 2 THEN 'both_classes' WHEN r.clean = 0 THEN 'unclean' ELSE 'used' END AS outcome
        FROM (SELECT key, count(*) AS copies, any_value(split) AS split, count(DISTINCT label) AS labels,
                     arg_min(label, (file_name, line_no)) AS label, arg_min(features, (file_name, line_no)) AS features
              FROM split GROUP BY key) s
        LEFT JOIN reviewed r ON r.name = regexp_replace(s.key, '\.[^.]*$', ''))
)
"""

TRAINING_EXAMPLES_SQL = TRAINING_EXAMPLES_CTE + "SELECT key, outcome, copies, split, label, features FROM examples"

DOWNLOAD_LOG_CTE = PHOTO_CATALOG_CTE + """, planned AS (
  SELECT c.photo_id, k.categories[1] AS category, c.download_url AS url
  FROM catalog c JOIN categories k USING (photo_id)
  WHERE c.media_type = 'photo' AND len(k.categories) = 1 AND k.categories[1] <> 'other' AND c.download_url IS NOT NULL
), answers AS (
  SELECT *, coalesce(status = 200 AND (hex(content) LIKE 'FFD8FF%' OR hex(content) LIKE '89504E47%'), false) AS good FROM url_fetches
), pictures AS (
  SELECT url, octet_length(content) AS length, md5(content) AS md5 FROM answers WHERE good
  QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, fetch_id DESC) = 1
), download_log AS (
  SELECT photo_id, category, category || '/' || photo_id || '.jpg' AS file_name,
         CASE WHEN p.url IS NOT NULL THEN 'stored' WHEN t.url IS NOT NULL THEN 'failed' ELSE 'unfetched' END AS status,
         coalesce(t.attempts, 0) AS attempts, p.length, p.md5
  FROM planned LEFT JOIN (SELECT url, count(*) AS attempts FROM answers GROUP BY url) t USING (url) LEFT JOIN pictures p USING (url)
)
"""

DOWNLOAD_LOG_SQL = DOWNLOAD_LOG_CTE + "SELECT * FROM download_log"

PENDING_DOWNLOADS_SQL = DOWNLOAD_LOG_CTE + """, tried AS (
  SELECT url, count(*) AS attempts, bool_or(good) AS done, arg_max(coalesce(status, 0), (fetched_at, fetch_id)) AS latest FROM answers GROUP BY url
), pending AS (
  SELECT url, lower(regexp_extract(url, '://([^/?#]*)', 1)) AS host, count(*) AS photos, coalesce(any_value(attempts), 0) AS attempts
  FROM planned LEFT JOIN tried USING (url) WHERE coalesce(NOT done AND latest <> 404, true) GROUP BY url
)
SELECT url, host, photos, attempts, position, 1.5 * (position - 1) AS start_after
FROM (SELECT *, row_number() OVER (PARTITION BY host ORDER BY attempts, url) AS position FROM pending)
"""

PICTURE_CREDITS_SQL = DOWNLOAD_LOG_CTE + """
SELECT photo_id, d.file_name, coalesce(lower(trim(c.license)) LIKE 'attribution%', false) AS allowed, coalesce(c.user_nick, c.user_id) AS author,
       c.title, c.license, nullif(c.f[17], '') AS license_url, c.page_url
FROM download_log d JOIN catalog c USING (photo_id) WHERE d.status = 'stored'
"""

CORPUS_FUNNEL_SQL = DOWNLOAD_LOG_CTE + TRAINING_EXAMPLES_CTE.replace("WITH parsed", ", parsed", 1) + """, reached AS (
  SELECT d.category, true AS planned, d.status = 'stored' AS stored, stored AND e.key IS NOT NULL AS featured,
         featured AND e.outcome = 'used' AND e.label = CASE d.category WHEN 'bird' THEN 1 ELSE 0 END AS usable
  FROM download_log d LEFT JOIN examples e ON e.key = d.photo_id || '.jpg'
), counted AS (
  SELECT c.category, s.stage, s.name, count(*) FILTER (WHERE CASE s.stage WHEN 1 THEN planned WHEN 2 THEN stored WHEN 3 THEN featured ELSE usable END) AS photos
  FROM (VALUES ('bird'), ('park')) c(category), (VALUES (1, 'planned'), (2, 'stored'), (3, 'featured'), (4, 'usable')) s(stage, name)
  LEFT JOIN reached r ON r.category = c.category GROUP BY ALL
)
SELECT *, photos / nullif(max(photos) FILTER (WHERE stage = 1) OVER (PARTITION BY category), 0) AS share FROM counted
"""

REMOVED_PHOTO_ROWS_SQL = PHOTO_CATALOG_CTE + r""", removed AS (
  SELECT photo_id, CAST(photo_id AS VARCHAR) AS id FROM catalog
  JOIN (SELECT url AS download_url, arg_max(coalesce(status, -1), (fetched_at, fetch_id)) AS status FROM url_fetches GROUP BY url) USING (download_url)
  WHERE status = 404
)
SELECT photo_id,
  (SELECT count(*) FROM photo_dump WHERE TRY_CAST(split_part(line, chr(9), 1) AS BIGINT) = r.photo_id) AS photo_dump,
  (SELECT count(*) FROM image_files WHERE regexp_extract(path, '/([0-9]+)[^/]*$', 1) = r.id) AS image_files,
  (SELECT count(*) FROM feature_lines WHERE regexp_extract(line, '^[0-9]+') = r.id) AS feature_lines,
  (SELECT count(*) FROM favorites f WHERE f.photo_id = r.photo_id) AS favorites,
  (SELECT count(*) FROM comments f WHERE f.photo_id = r.photo_id) AS comments,
  (SELECT count(*) FROM memberships f WHERE f.photo_id = r.photo_id) AS memberships,
  (SELECT count(*) FROM tag_edits f WHERE f.photo_id = r.photo_id) AS tag_edits,
  (SELECT count(*) FROM image_reviews WHERE regexp_extract(image_key, '^[0-9]+') = r.id) AS image_reviews
FROM removed r
"""

ORACLE_SQL = {
    "collect_class_images": DOWNLOAD_LOG_SQL,
    "corpus_funnel": CORPUS_FUNNEL_SQL,
    "credit_licensed_images": PICTURE_CREDITS_SQL,
    "purge_removed_photos": REMOVED_PHOTO_ROWS_SQL,
}
