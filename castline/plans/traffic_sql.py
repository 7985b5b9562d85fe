"""DuckDB reference queries for the request traffic reports."""

from castline.sources.tables_sql import (
    CLEAN_TESTS_CTE,
    FEATURES,
    REQUESTS_CTE,
    expand_list_to_columns,
)

REQUEST_DECODE = f"""
WITH {REQUESTS_CTE}
SELECT msg_partition, msg_offset, msg_ts, key_text, request_id, model, {expand_list_to_columns("features", FEATURES)} FROM requests
"""

REQUEST_ROUTING_REPORT = f"""
WITH {REQUESTS_CTE}
SELECT model, count(*) AS n_messages, count(DISTINCT request_id) AS n_request_ids,
    count(*) FILTER (complete) AS n_complete, count(*) FILTER (answered) AS n_answered
FROM judged GROUP BY model
"""

REQUEST_HEAVY_KEYS = """
SELECT decode(msg_key) AS key_text, n_messages, n_total
FROM (
    SELECT msg_key, count(*) AS n_messages, (sum(count(*)) OVER ())::BIGINT AS n_total
    FROM model_requests WHERE msg_key IS NOT NULL GROUP BY msg_key)
WHERE n_messages > 0.002 * n_total
"""

# Exact counts. The estimates match them as long as the IDs fit within the sketch's capacity.
REQUEST_DISTINCT_COUNTS = f"""
WITH {REQUESTS_CTE}
SELECT route, msg_ts::DATE AS request_day, count(*) AS n_messages, count(DISTINCT request_id) AS n_request_ids
FROM requests GROUP BY GROUPING SETS ((route, request_day), (route))
"""

REQUEST_FEATURE_DRIFT = f"""
WITH {CLEAN_TESTS_CTE}, {REQUESTS_CTE},
trained AS (SELECT unnest(string_split('{FEATURES}', ', ')) AS feature, unnest(features) AS x FROM clean_tests),
asked AS (
    SELECT date_trunc('week', msg_ts)::DATE AS week_start, unnest(string_split('{FEATURES}', ', ')) AS feature,
        unnest(features) AS x
    FROM judged WHERE answered AND len([v FOR v IN features IF isfinite(v)]) = 8),
deciles AS (
    SELECT feature, [xs[(k * len(xs) + 9) // 10] FOR k IN range(1, 10)] AS edges
    FROM (SELECT feature, list(x ORDER BY x) AS xs FROM trained GROUP BY feature)),
expected AS (
    SELECT feature, count(*) AS n_trained, histogram(len([e FOR e IN edges IF e < x])) AS p_counts
    FROM trained JOIN deciles USING (feature) GROUP BY feature),
observed AS (
    SELECT week_start, feature, count(*) AS n_requests,
        histogram(coalesce(len([e FOR e IN edges IF e < x]), 0)) AS q_counts
    FROM asked LEFT JOIN deciles USING (feature) GROUP BY week_start, feature),
bins AS (
    SELECT week_start, feature, n_requests, (coalesce(p_counts[bin], 0) + 0.5) / (coalesce(n_trained, 0) + 5) AS p,
        (coalesce(q_counts[bin], 0) + 0.5) / (n_requests + 5) AS q
    FROM (SELECT *, unnest(range(10)) AS bin FROM observed LEFT JOIN expected USING (feature)))
SELECT week_start, feature, n_requests, sum((q - p) * ln(q / p)) AS psi FROM bins GROUP BY ALL
"""
