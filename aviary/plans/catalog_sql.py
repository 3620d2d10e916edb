"""DuckDB statements that restate the catalogue jobs over the same tables (registered
as views under their table names). Tests run them beside the Spark jobs and compare."""

PHOTO_CATALOG_CTE = r"""
WITH dump_lines AS (
  SELECT file_name, line_no, string_split(line, chr(9)) AS f FROM photo_dump
), accepted AS (
  SELECT file_name, line_no, f, TRY_CAST(f[1] AS BIGINT) AS photo_id FROM dump_lines
  WHERE len(f) >= 23 AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL
), first_lines AS (
  SELECT * FROM accepted QUALIFY row_number() OVER (PARTITION BY photo_id ORDER BY file_name, line_no) = 1
), catalog AS (
  SELECT photo_id,
    nullif(f[2], '') AS user_id,
    url_decode(nullif(f[3], '')) AS user_nick,
    try_strptime(nullif(f[4], ''), ['%Y-%m-%d %H:%M:%S.%f', '%Y-%m-%d %H:%M:%S']) AS date_taken,
    to_timestamp(TRY_CAST(nullif(f[5], '') AS BIGINT)) AS date_uploaded,
    url_decode(nullif(f[6], '')) AS capture_device,
    replace(nullif(f[7], ''), '+', ' ') AS title,
    nullif(f[8], '') AS description,
    url_decode(nullif(f[9], '')) AS user_tags,
    list_filter(list_transform(string_split(f[9], ','), lambda x: url_decode(x)), lambda x: x <> '') AS tags,
    TRY_CAST(nullif(f[11], '') AS DOUBLE) AS longitude,
    TRY_CAST(nullif(f[12], '') AS DOUBLE) AS latitude,
    TRY_CAST(nullif(f[13], '') AS INTEGER) AS accuracy,
    nullif(f[14], '') AS page_url,
    nullif(f[15], '') AS download_url,
    nullif(f[16], '') AS license,
    CASE WHEN trim(f[23]) = '0' THEN 'photo' ELSE 'video' END AS media_type,
    file_name AS source_file,
    f
  FROM first_lines
), photo_tags AS (
  SELECT DISTINCT photo_id, user_id, tag FROM (
    SELECT photo_id, user_id, lower(trim(unnest(tags))) AS tag FROM catalog) WHERE tag <> ''
), class_vocab AS (
  SELECT DISTINCT lower(trim(term)) AS term, CASE list_name WHEN 'birds' THEN 'bird' ELSE 'park' END AS category
  FROM vocab_terms WHERE list_name IN ('birds', 'parks') AND trim(term) <> ''
  UNION
  SELECT * FROM (VALUES ('bird', 'bird'), ('birds', 'bird'), ('park', 'park'), ('parks', 'park'),
                        ('nationalpark', 'park')) AS v(term, category)
), categories AS (
  SELECT c.photo_id, coalesce(h.cats, ['other']) AS categories, coalesce(len(h.cats) > 1, false) AS multi
  FROM catalog c LEFT JOIN (
    SELECT photo_id, list_sort(list_distinct(list(category))) AS cats
    FROM (SELECT photo_id, lower(trim(replace(unnest(tags), '+', ' '))) AS term FROM catalog) JOIN class_vocab USING (term)
    GROUP BY photo_id) h USING (photo_id)
), fans AS (
  SELECT photo_id, count(DISTINCT user_id) AS fans, list_sort(list_distinct(list(user_id))) AS users,
         min(favedate) AS first_fave, max(favedate) AS last_fave
  FROM favorites GROUP BY photo_id
)
"""

PHOTO_CATALOG_SQL = PHOTO_CATALOG_CTE + """
SELECT * EXCLUDE (f) FROM catalog
"""

PHOTO_LOCATIONS_SQL = PHOTO_CATALOG_CTE + """
SELECT photo_id, CASE WHEN ok THEN latitude END AS latitude, CASE WHEN ok THEN longitude END AS longitude,
       CASE WHEN ok THEN accuracy END AS accuracy, ok AS has_location
FROM (SELECT *, coalesce(latitude IS NOT NULL AND longitude IS NOT NULL AND latitude BETWEEN -90 AND 90
                         AND longitude BETWEEN -180 AND 180, false) AS ok FROM catalog)
"""

TAGGED_BIRD_PHOTOS_SQL = PHOTO_CATALOG_CTE + """
SELECT photo_id, user_id, download_url FROM catalog
WHERE media_type = 'photo' AND coalesce(regexp_matches(user_tags, 'bird,'), false)
"""

BIRD_OR_SKY_2010_2011_SQL = PHOTO_CATALOG_CTE + """
SELECT photo_id, user_id, date_uploaded, title FROM catalog
WHERE media_type = 'photo'
  AND date_uploaded >= TIMESTAMPTZ '2010-01-01 00:00:00+00' AND date_uploaded < TIMESTAMPTZ '2012-01-01 00:00:00+00'
  AND list_has_any(list_transform(tags, lambda x: lower(x)), ['bird', 'sky'])
"""

PHOTOS_NAMING_FEATHERS_SQL = PHOTO_CATALOG_CTE + """
SELECT photo_id, user_id, date_uploaded, title FROM catalog
WHERE contains(lower(title), 'feather') OR contains(lower(description), 'feather') OR contains(lower(user_tags), 'feather')
"""

FACET_COUNTS_SQL = PHOTO_CATALOG_CTE + """
SELECT facet, value, count(*) AS count FROM (
  SELECT 'media_type' AS facet, media_type AS value FROM catalog
  UNION ALL SELECT 'license', license FROM catalog
  UNION ALL SELECT 'capture_device', capture_device FROM catalog
  UNION ALL SELECT 'upload_year', CAST(year(timezone('UTC', date_uploaded)) AS VARCHAR) FROM catalog
  UNION ALL SELECT 'tag', tag FROM (SELECT DISTINCT photo_id, lower(unnest(tags)) AS tag FROM catalog)
) GROUP BY facet, value
"""

USER_TAG_COUNTS_SQL = PHOTO_CATALOG_CTE + """
SELECT user_id, tag, count, row_number() OVER (PARTITION BY user_id ORDER BY count DESC, tag) AS rank
FROM (SELECT user_id, tag, count(*) AS count FROM photo_tags GROUP BY user_id, tag)
"""

RELATED_TAGS_SQL = PHOTO_CATALOG_CTE + """
SELECT * FROM (
  SELECT tag, related, co, row_number() OVER (PARTITION BY tag ORDER BY co DESC, related) AS rank
  FROM (SELECT a.tag, b.tag AS related, count(*) AS co FROM photo_tags a JOIN photo_tags b USING (photo_id)
        WHERE a.tag <> b.tag GROUP BY a.tag, b.tag))
WHERE rank <= 10
"""

USER_PHOTO_STATS_SQL = PHOTO_CATALOG_CTE + """
SELECT u.user_id, count(c.photo_id) AS photos, min(c.date_uploaded) AS first_upload, min(c.date_taken) AS first_taken
FROM (SELECT DISTINCT user_id FROM users) u LEFT JOIN catalog c USING (user_id) GROUP BY u.user_id
"""

PHOTO_CATEGORIES_SQL = PHOTO_CATALOG_CTE + """
SELECT photo_id, categories, multi FROM categories
"""

VOCABULARY_TAG_MATCHES_SQL = PHOTO_CATALOG_CTE + """
SELECT DISTINCT candidate, category
FROM (SELECT DISTINCT replace(unnest(tags), '+', ' ') AS candidate FROM catalog) c
JOIN (SELECT DISTINCT lower(trim(term)) AS k, CASE list_name WHEN 'birds' THEN 'bird' ELSE 'park' END AS category
      FROM vocab_terms WHERE list_name IN ('birds', 'parks') AND trim(term) <> '') v ON lower(trim(c.candidate)) = v.k
"""

DOWNLOAD_PLAN_SQL = PHOTO_CATALOG_CTE + """
SELECT c.photo_id, k.categories[1] AS category, c.download_url AS url, CAST(c.photo_id AS VARCHAR) || '.jpg' AS file_name,
       CAST(c.photo_id % 10 AS INTEGER) AS shard
FROM catalog c JOIN categories k USING (photo_id)
WHERE c.media_type = 'photo' AND len(k.categories) = 1 AND k.categories[1] <> 'other' AND c.download_url IS NOT NULL
"""

PHOTO_SIZE_URLS_SQL = PHOTO_CATALOG_CTE + """
SELECT photo_id, size, 'http://farm' || farm || '.static.photoshare.test/' || server || '/' || photo_id || '_' || secret
       || '_' || size || '.jpg' AS url
FROM (SELECT photo_id, TRY_CAST(f[19] AS INTEGER) AS farm, TRY_CAST(f[18] AS INTEGER) AS server, nullif(f[20], '') AS secret
      FROM catalog), (VALUES ('s'), ('t'), ('m'), ('z'), ('b')) AS s(size)
WHERE farm IS NOT NULL AND server IS NOT NULL AND secret IS NOT NULL
"""

THIRD_PAGE_OF_PHOTOS_SQL = PHOTO_CATALOG_CTE + """
SELECT position, photo_id, date_uploaded, pages FROM (
  SELECT photo_id, date_uploaded,
         row_number() OVER (ORDER BY date_uploaded DESC NULLS LAST, photo_id) AS position,
         CAST(ceil(count(*) OVER () / 100) AS BIGINT) AS pages
  FROM catalog WHERE media_type = 'photo')
WHERE position BETWEEN 201 AND 300
"""

TOP_PHOTOS_SQL = PHOTO_CATALOG_CTE + """
SELECT * FROM (
  SELECT 'recent' AS ranking, CAST(row_number() OVER (ORDER BY date_uploaded DESC NULLS LAST, photo_id) AS INTEGER) AS rank,
         photo_id, CAST(epoch(date_uploaded) AS BIGINT) AS score
  FROM catalog WHERE media_type = 'photo'
  UNION ALL
  SELECT 'favored', CAST(row_number() OVER (ORDER BY coalesce(f.fans, 0) DESC, photo_id) AS INTEGER), photo_id,
         coalesce(f.fans, 0)
  FROM catalog LEFT JOIN fans f USING (photo_id) WHERE media_type = 'photo')
WHERE rank <= 50
"""

COLLECTION_PHOTOS_SQL = PHOTO_CATALOG_CTE + """
SELECT m.collection_id, m.photo_id, m.kind, c.title, m.added,
       CASE WHEN m.kind = 'gallery' THEN coalesce(m.comment, '') END AS comment
FROM (SELECT collection_id, photo_id, arg_min(kind, added) AS kind, min(added) AS added,
             (list(comment ORDER BY added, comment IS NULL, comment))[1] AS comment
      FROM memberships GROUP BY collection_id, photo_id) m
JOIN catalog c USING (photo_id)
"""

COLLECTION_SUMMARY_SQL = """
SELECT collection_id, any_value(owner_id) AS owner_id, any_value(kind) AS kind, any_value(collection_title) AS title,
       count(DISTINCT photo_id) AS photos, min(added) AS first_added, max(added) AS last_added
FROM memberships GROUP BY collection_id
"""

USER_FAVORITES_SQL = PHOTO_CATALOG_CTE + """
SELECT f.user_id, f.photo_id, min(f.favedate) AS favedate, any_value(c.user_id) AS owner_id,
       any_value(c.media_type) AS media_type
FROM favorites f JOIN catalog c USING (photo_id) GROUP BY f.user_id, f.photo_id
"""

USER_CONTACTS_SQL = """
WITH u AS (SELECT DISTINCT ON (user_id) * FROM users)
SELECT p.user_id, p.contact_id, trim(v.username) AS contact_name
FROM (SELECT DISTINCT user_id, unnest(contacts) AS contact_id FROM u) p LEFT JOIN u v ON v.user_id = p.contact_id
"""

USERS_BY_NAME_OR_EMAIL_SQL = """
WITH u AS (SELECT DISTINCT user_id, username, email FROM users),
probes AS (SELECT DISTINCT upper(trim(username)) AS probe FROM users
           UNION SELECT DISTINCT email FROM users WHERE email IS NOT NULL)
SELECT DISTINCT p.probe, u.user_id, u.username FROM probes p
JOIN u ON lower(trim(p.probe)) = lower(trim(u.username)) OR lower(trim(p.probe)) = lower(trim(u.email))
"""

PHOTO_COMMENTS_SQL = PHOTO_CATALOG_CTE + """
SELECT c.photo_id, count(m.comment_id) AS n_comments,
       CASE WHEN count(m.comment_id) > 0 THEN
         list({'comment_id': m.comment_id, 'author_id': m.author_id, 'created': m.created, 'text': m.text}
              ORDER BY m.created, m.comment_id) END AS comments
FROM catalog c LEFT JOIN comments m USING (photo_id) GROUP BY c.photo_id
"""

PHOTO_CONTEXTS_SQL = PHOTO_CATALOG_CTE + """
SELECT photo_id, sets, pools, CAST(len(sets) AS INTEGER) AS set_count, CAST(len(pools) AS INTEGER) AS pool_count FROM (
  SELECT c.photo_id, coalesce(m.sets, []) AS sets, coalesce(m.pools, []) AS pools FROM catalog c LEFT JOIN (
    SELECT photo_id,
           list_sort(list_distinct(list(collection_id) FILTER (WHERE kind = 'set'))) AS sets,
           list_sort(list_distinct(list(collection_id) FILTER (WHERE kind = 'pool'))) AS pools
    FROM memberships WHERE kind IN ('set', 'pool') GROUP BY photo_id) m USING (photo_id))
"""

PHOTO_FAVORITE_STATS_SQL = PHOTO_CATALOG_CTE + """
SELECT c.photo_id, coalesce(f.fans, 0) AS fans, coalesce(f.users, []) AS users, f.first_fave, f.last_fave
FROM catalog c LEFT JOIN fans f USING (photo_id)
"""

DUMP_REVISIONS_SQL = PHOTO_CATALOG_CTE + """
SELECT photo_id, count(*) AS lines, count(DISTINCT sha256(l.line)) AS versions,
       list_sort(list_distinct(list(a.file_name))) AS files, count(DISTINCT sha256(l.line)) > 1 AS changed
FROM accepted a JOIN photo_dump l USING (file_name, line_no)
GROUP BY photo_id HAVING count(*) > 1
"""

OWNER_ICONS_SQL = """
SELECT DISTINCT user_id, CASE WHEN icon_server > 0 THEN 'http://photos' || icon_server || '.photoshare.test/buddyicons/' || user_id || '.jpg'
                              ELSE 'http://www.photoshare.test/images/buddyicon.jpg' END AS icon_url
FROM users
"""

ORACLE_SQL = {
    "owner_icon_urls": OWNER_ICONS_SQL,
    "photo_locations": PHOTO_LOCATIONS_SQL,
    "filter_photos_by_tag": TAGGED_BIRD_PHOTOS_SQL,
    "search_photos": BIRD_OR_SKY_2010_2011_SQL,
    "search_photo_texts": PHOTOS_NAMING_FEATHERS_SQL,
    "facet_counts": FACET_COUNTS_SQL,
    "user_tag_counts": USER_TAG_COUNTS_SQL,
    "related_tags": RELATED_TAGS_SQL,
    "user_photo_stats": USER_PHOTO_STATS_SQL,
    "categorize_photos": PHOTO_CATEGORIES_SQL,
    "match_vocabulary": VOCABULARY_TAG_MATCHES_SQL,
    "download_plan": DOWNLOAD_PLAN_SQL,
    "photo_urls": PHOTO_SIZE_URLS_SQL,
    "paginate_photos": THIRD_PAGE_OF_PHOTOS_SQL,
    "top_photos": TOP_PHOTOS_SQL,
    "collection_photos": COLLECTION_PHOTOS_SQL,
    "list_collections": COLLECTION_SUMMARY_SQL,
    "user_favorites": USER_FAVORITES_SQL,
    "user_contacts": USER_CONTACTS_SQL,
    "find_users": USERS_BY_NAME_OR_EMAIL_SQL,
    "photo_comments": PHOTO_COMMENTS_SQL,
    "photo_contexts": PHOTO_CONTEXTS_SQL,
    "photo_favorite_stats": PHOTO_FAVORITE_STATS_SQL,
    "dump_revisions": DUMP_REVISIONS_SQL,
}
