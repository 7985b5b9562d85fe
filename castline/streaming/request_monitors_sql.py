"""DuckDB SQL equivalents of the request monitors' output once all available messages are processed."""

from castline.sources.tables_sql import CLEAN_TESTS_CTE, PAYLOAD_NAMES, REQUESTS_CTE

STREAM_REQUEST_GATE = f"""
WITH {REQUESTS_CTE}
SELECT msg_partition, msg_offset, model, request_id, features, list_bool_or([isnan(x) FOR x IN features]) AS has_nan
FROM judged WHERE answered
"""

STREAM_REQUEST_QUARANTINE = f"""
WITH {REQUESTS_CTE}
SELECT msg_partition, msg_offset,
    CASE WHEN coalesce(octet_length(msg_value), 0) = 0 THEN 'empty' WHEN model IS NULL THEN 'no_model'
        WHEN route = 'other' THEN 'other_model' WHEN request_id IS NULL THEN 'no_request_id'
        ELSE 'missing_features' END AS reason,
    request_id, model,
    CASE WHEN reason = 'missing_features' THEN [key FOR key, place IN {PAYLOAD_NAMES} IF features[place] IS NULL]
        ELSE [] END AS missing_features,
    msg_value
FROM judged WHERE NOT answered
"""

STREAM_OUT_OF_RANGE_REQUESTS = f"""
WITH {CLEAN_TESTS_CTE}, {REQUESTS_CTE},
ranges AS (
    SELECT place, min(x) AS low, max(x) AS high
    FROM (SELECT generate_subscripts(features, 1) AS place, unnest(features) AS x FROM clean_tests) GROUP BY place),
asked AS (SELECT *, generate_subscripts(features, 1) AS place, unnest(features) AS x FROM judged WHERE answered)
SELECT msg_partition, msg_offset, request_id, model, list({PAYLOAD_NAMES}[place] ORDER BY place) AS outside_features
FROM asked LEFT JOIN ranges USING (place) WHERE low IS NULL OR isnan(x) OR x < low OR x > high GROUP BY ALL
"""

STREAM_REQUEST_RATES = f"""
WITH {REQUESTS_CTE}
SELECT date_trunc('hour', msg_ts) AS hour_start, route, count(*) AS n_messages, count(*) FILTER (answered) AS n_answered
FROM judged GROUP BY ALL
"""
