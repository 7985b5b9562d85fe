"""DuckDB SQL reference queries for the news article jobs."""

from castline.sources.tables_sql import ARTICLES_CTE

KEYED_HOLDOUT_SPLIT = """
SELECT article_id, (('0x' || md5(coalesce(url, ''))[:8])::BIGINT % 100)::INTEGER AS slot, slot >= 80 AS held_out
FROM news_articles
"""

NEWS_TRAINING_VECTORS = f"WITH {ARTICLES_CTE} FROM examples"

NEWS_INVALID_ROWS = f"""
WITH {ARTICLES_CTE},
cells AS (SELECT article_id, url, generate_subscripts(features, 1) AS feature_no, unnest(features) AS x FROM articles),
faults AS (
    SELECT article_id, url, feature, feature_no
    FROM cells JOIN feature_names USING (feature_no) WHERE x IS NULL OR NOT isfinite(x)
    UNION ALL SELECT article_id, url, 'shares', len(features) + 1 FROM articles WHERE shares IS NULL OR shares <= -1)
SELECT article_id, url, list(feature ORDER BY feature_no) AS bad_columns, count(*)::INTEGER AS n_bad
FROM faults GROUP BY article_id, url
"""

_SCALE_FACTORS_CTE = f"""{ARTICLES_CTE},
cells AS (SELECT article_id, generate_subscripts(features, 1) AS feature_no, unnest(features) AS x FROM examples),
factors AS (
    SELECT feature, feature_names.feature_no, count(x) AS n_rows, coalesce(stddev_samp(x), 0) AS std_dev,
        CASE WHEN std_dev > 0 THEN 1 / std_dev ELSE 0 END AS factor
    FROM feature_names LEFT JOIN cells USING (feature_no) GROUP BY feature, feature_names.feature_no)"""

NEWS_SCALER_FIT = f"WITH {_SCALE_FACTORS_CTE} FROM factors"

NEWS_SCALED_FEATURES = f"""
WITH {_SCALE_FACTORS_CTE}
SELECT article_id, list(CASE WHEN factor > 0 THEN x * factor ELSE 0 END ORDER BY feature_no) AS scaled
FROM cells JOIN factors USING (feature_no) GROUP BY article_id
"""

NEWS_TARGET_SKEW = " UNION ALL ".join(f"""
SELECT '{target}' AS target, count(*) AS n_rows, avg(x) AS mean_value, median(x) AS median_value,
    stddev_samp(x) AS std_dev, CASE WHEN min(x) < max(x) THEN avg(gap ** 3) / avg(gap ** 2) ** 1.5 END AS skew
FROM (SELECT {value} AS x, x - avg(x) OVER () AS gap FROM news_articles WHERE shares > -1)
""" for target, value in [("raw", "shares::DOUBLE"), ("log", "ln(1 + shares::DOUBLE)")])

NEWS_FEATURE_CORRELATION = f"""
WITH {ARTICLES_CTE},
variables AS (FROM feature_names UNION ALL SELECT 'log_shares', count(*) + 1 FROM feature_names),
firsts AS (
    SELECT xs, generate_subscripts(xs, 1) AS i FROM (SELECT list_append(features, log_shares) AS xs FROM examples)),
seconds AS (SELECT i, xs[i] AS x, unnest(range(i + 1, len(xs) + 1)) AS j, unnest(xs[i + 1:]) AS y FROM firsts),
measured AS (
    SELECT i, j, CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS correlation
    FROM seconds GROUP BY i, j)
SELECT a.feature AS column_a, b.feature AS column_b, correlation
FROM variables a JOIN variables b ON a.feature_no < b.feature_no
    LEFT JOIN measured ON i = a.feature_no AND j = b.feature_no
"""
