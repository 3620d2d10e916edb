"""DuckDB statements that restate the image-file jobs needing no pixels."""

SHARD_KEYS_SQL = r"""
SELECT path, key, shard, CAST(shard % 2 AS INTEGER) AS parity, by_digit FROM (
  SELECT path, key, regexp_matches(stem, '[0-9]$') AS by_digit,
         CAST(CASE WHEN regexp_matches(stem, '[0-9]$') THEN CAST(right(stem, 1) AS INTEGER)
              ELSE list_sum(list_transform(range(octet_length(encode(key))),
                                           lambda i: CAST(('0x' || substr(hex(encode(key)), 2 * i + 1, 2)) AS INTEGER))) % 10
              END AS INTEGER) AS shard
  FROM (SELECT path, key, regexp_replace(key, '\.[^.]*$', '') AS stem
        FROM (SELECT path, regexp_extract(path, '[^/]*$') AS key FROM image_files)))
"""

FILENAME_LABELS_SQL = r"""
SELECT path, regexp_extract(path, '[^/]*$') AS key,
       CASE WHEN starts_with(regexp_extract(path, '[^/]*$'), 'pos') THEN 1.0 ELSE 0.0 END AS label
FROM image_files
"""

DUPLICATE_CONTENT_SQL = r"""
SELECT md5(content) AS digest, count(*) AS n, list_sort(list(path)) AS paths,
       list_sort(list_distinct(list(split_part(path, '/', -2)))) AS classes,
       count(DISTINCT split_part(path, '/', -2)) > 1 AS cross_class
FROM image_files WHERE length > 0 GROUP BY content HAVING count(*) >= 2
"""

RESOLVED_REVIEWS_SQL = r"""
SELECT r.image_key, r.clean, r.reviews, r.conflict, coalesce(f.matched, 0) AS matched FROM (
  SELECT image_key, (list(clean ORDER BY reviewed_at DESC, review_id DESC))[1] AS clean, count(*) AS reviews,
         min(clean) <> max(clean) AS conflict
  FROM image_reviews GROUP BY image_key) r
LEFT JOIN (SELECT regexp_extract(path, '[^/]*$') AS image_key, count(*) AS matched FROM image_files GROUP BY 1) f
USING (image_key)
"""

ORACLE_SQL = {
    "shard_keys": SHARD_KEYS_SQL,
    "label_by_filename": FILENAME_LABELS_SQL,
    "duplicate_image_content": DUPLICATE_CONTENT_SQL,
    "resolve_reviews": RESOLVED_REVIEWS_SQL,
}
