"""DuckDB statements that restate the histogram-line jobs over the same tables."""

from aviary.operators.models import check_rule_weights

LABELLED_LINES_CTE = r"""
WITH parsed AS (
  SELECT file_name, line_no, line, strpos(line, ',') > 0 AS has_comma,
         CASE WHEN strpos(line, ',') > 0 THEN regexp_replace(regexp_extract(line, '^(.*),', 1), '^\s+|\s+$', '', 'g') END AS key,
         CASE split_part(file_name, '/', -2) WHEN 'bird' THEN 1.0 WHEN 'park' THEN 0.0 END AS label,
         regexp_replace(regexp_extract(line, ',([^,]*)$', 1), '^\s+|\s+$', '', 'g') AS vtext
  FROM feature_lines
), split_values AS (
  SELECT *, CASE WHEN vtext = '' THEN []::VARCHAR[] ELSE regexp_split_to_array(vtext, '\s+') END AS v FROM parsed
), labelled AS (
  SELECT file_name, line_no, line, key, label, reason, CASE WHEN reason IS NULL THEN n END AS features FROM (
    SELECT *, CASE WHEN NOT has_comma THEN 'no_comma' WHEN len(v) <> 64 THEN 'width'
                   WHEN NOT list_bool_and(list_transform(n, lambda x: x IS NOT NULL AND isfinite(x))) THEN 'not_numeric'
              END AS reason
    FROM (SELECT *, list_transform(v, lambda x: TRY_CAST(x AS DOUBLE)) AS n FROM split_values))
), valid AS (
  SELECT * FROM labelled WHERE reason IS NULL
), split AS (
  SELECT *, CASE WHEN ('0x' || substr(md5('42:' || key), 1, 8))::BIGINT % 100 < 70 THEN 'train' ELSE 'test' END AS split
  FROM valid
), positions AS (
  SELECT file_name, line_no, key, label, split, unnest(features) AS x, unnest(range(64)) AS pos FROM split
)
"""

LABELLED_HISTOGRAMS_SQL = LABELLED_LINES_CTE + """
SELECT file_name, line_no, key, label, features, reason FROM labelled
"""

FEATURE_REJECTS_SQL = LABELLED_LINES_CTE + """
SELECT file_name, line_no, reason, line FROM labelled WHERE reason IS NOT NULL
"""

CLASS_POSITION_MEANS_SQL = LABELLED_LINES_CTE + """
SELECT label, CAST(pos AS INTEGER) AS pos, avg(x) AS mean, count(*) AS rows FROM positions GROUP BY label, pos
"""

CLASS_POSITION_MAXIMA_SQL = LABELLED_LINES_CTE + """
SELECT label, CAST(pos AS INTEGER) AS pos, max(x) AS max FROM positions GROUP BY label, pos
"""

SEEDED_SAMPLE_50_SQL = LABELLED_LINES_CTE + """
SELECT label, rank, file_name, line_no, key FROM (
  SELECT label, file_name, line_no, key,
         row_number() OVER (PARTITION BY label ORDER BY md5('42:' || file_name || ':' || line_no), file_name, line_no) AS rank
  FROM valid) WHERE rank <= 50
"""

SAMPLE_PROFILES_SQL = LABELLED_LINES_CTE + """
, ranked AS (
  SELECT label, features,
         row_number() OVER (PARTITION BY label ORDER BY md5('42:' || file_name || ':' || line_no), file_name, line_no) AS rank
  FROM valid
), sampled AS (
  SELECT label, rank, unnest(features) AS x, unnest(range(64)) AS pos FROM ranked WHERE rank <= 1000
)
SELECT CAST(p.pos AS INTEGER) AS pos,
       avg(x) FILTER (WHERE label = 1.0 AND rank <= 50) AS bird_50,
       avg(x) FILTER (WHERE label = 0.0 AND rank <= 50) AS park_50,
       avg(x) FILTER (WHERE label = 1.0) AS bird_1000,
       avg(x) FILTER (WHERE label = 0.0) AS park_1000,
       max(x) FILTER (WHERE label = 1.0) AS max_bird_1000
FROM range(64) p(pos) LEFT JOIN sampled s ON s.pos = p.pos GROUP BY p.pos
"""

SPLIT_TRAIN_TEST_SQL = LABELLED_LINES_CTE + """
SELECT file_name, line_no, key, label, split FROM split
"""

SHUFFLE_SPLIT_SQL = LABELLED_LINES_CTE + """
SELECT file_name, line_no, position, CASE WHEN position <= 800 THEN 'train' ELSE 'test' END AS split FROM (
  SELECT file_name, line_no,
         row_number() OVER (ORDER BY md5('42:' || file_name || ':' || line_no), file_name, line_no) AS position
  FROM valid)
"""

CLASS_BALANCE_SQL = LABELLED_LINES_CTE + """
SELECT s.split, coalesce(rows, 0) AS rows, coalesce(positives, 0) AS positives,
       CASE WHEN coalesce(rows, 0) > 0 THEN positives / rows END AS share
FROM (VALUES ('train'), ('test'), ('all')) s(split) LEFT JOIN (
  SELECT split, count(*) AS rows, count(*) FILTER (WHERE label = 1.0) AS positives FROM split GROUP BY split
  UNION ALL SELECT 'all', count(*), count(*) FILTER (WHERE label = 1.0) FROM split) c USING (split)
"""

ONE_STEP_WEIGHTS_SQL = LABELLED_LINES_CTE + """
SELECT CAST(p.pos AS INTEGER) AS pos, coalesce(avg((label - 0.5) * x), 0) AS weight
FROM range(64) p(pos) LEFT JOIN (SELECT * FROM positions WHERE split = 'train') t ON t.pos = p.pos GROUP BY p.pos
"""

TRAIN_SCALED_SQL = LABELLED_LINES_CTE + """
, sd AS (SELECT pos, stddev_samp(x) AS sd FROM positions WHERE split = 'train' GROUP BY pos)
SELECT file_name, line_no, split, list(CASE WHEN sd.sd = 0 OR sd.sd IS NULL THEN 0 ELSE x / sd.sd END ORDER BY p.pos) AS scaled
FROM positions p JOIN sd USING (pos) GROUP BY file_name, line_no, split
"""

CHECK_WEIGHTS_LITERAL = "[" + ", ".join(repr(w) for w in check_rule_weights()) + "]::DOUBLE[]"

FIXED_MODEL_TEST_SCORES_CTE = LABELLED_LINES_CTE + f"""
, scored AS (
  SELECT label, CASE WHEN list_inner_product(list_transform(features, lambda x: coalesce(x, 0.0)), {CHECK_WEIGHTS_LITERAL}) > 0 THEN 1.0 ELSE 0.0 END AS prediction
  FROM split WHERE split = 'test'
)
"""

FIXED_MODEL_HOLDOUT_SQL = FIXED_MODEL_TEST_SCORES_CTE + """
SELECT CASE WHEN count(*) > 0 THEN count(*) END AS rows, avg(CAST(prediction = label AS DOUBLE)) AS accuracy,
       1 - avg(CAST(prediction = label AS DOUBLE)) AS error_rate, avg((prediction - label) ^ 2) AS mse
FROM scored
"""

FIXED_MODEL_CONFUSION_SQL = FIXED_MODEL_TEST_SCORES_CTE + """
SELECT l.label, p.prediction, count(s.label) AS count
FROM (VALUES (0.0), (1.0)) l(label) CROSS JOIN (VALUES (0.0), (1.0)) p(prediction)
LEFT JOIN scored s ON s.label = l.label AND s.prediction = p.prediction
GROUP BY l.label, p.prediction
"""

SAVED_MODELS_SQL = """
SELECT model_id, path, m ->> 'class' AS model_class, m ->> 'version' AS version, n AS num_features,
       CAST(m ->> 'numClasses' AS INTEGER) AS num_classes, CAST(len(weights) AS INTEGER) AS weight_count,
       coalesce(n = len(weights) AND list_count(weights) = len(weights), false) AS usable
FROM (SELECT *, CAST(m ->> 'numFeatures' AS INTEGER) AS n FROM (SELECT *, CASE WHEN json_valid(metadata) THEN metadata END AS m FROM saved_models))
"""

FEATURE_MATRIX_SQL = LABELLED_LINES_CTE + """
SELECT CASE label WHEN 1 THEN 'bird' ELSE 'park' END AS class, separator, features FROM valid, (VALUES ('space'), ('comma')) s(separator)
"""

ORACLE_SQL = {
    "read_model_metadata": SAVED_MODELS_SQL,
    "write_feature_matrix": FEATURE_MATRIX_SQL,
    "feature_rejects": FEATURE_REJECTS_SQL,
    "feature_means": CLASS_POSITION_MEANS_SQL,
    "feature_maxima": CLASS_POSITION_MAXIMA_SQL,
    "sample_per_class": SEEDED_SAMPLE_50_SQL,
    "compare_sample_profiles": SAMPLE_PROFILES_SQL,
    "split_train_test": SPLIT_TRAIN_TEST_SQL,
    "shuffle_split": SHUFFLE_SPLIT_SQL,
    "class_balance": CLASS_BALANCE_SQL,
    "model_coefficients": ONE_STEP_WEIGHTS_SQL,
    "standard_scale": TRAIN_SCALED_SQL,
    "holdout_metrics": FIXED_MODEL_HOLDOUT_SQL,
    "confusion_matrix": FIXED_MODEL_CONFUSION_SQL,
}
