"""DuckDB common table expressions that read the tables, shared by the `*_sql` modules.

Those modules are SQL reference implementations of the corresponding jobs. They share no code with the jobs,
so tests can use them as an independent check of the results.
"""

FEATURES = "cement, blast_furnace_slag, fly_ash, water, superplasticizer, coarse_aggregate, fine_aggregate, age"
PAYLOAD_NAMES = "['Cement', 'BlastFurnaceSlag', 'FlyAsh', 'Water', 'Superplasticizer', 'CoarseAggregate', 'FineAggregate', 'Age']"
CLASSIFIER = "'concrete_strength_rf_classification'"
REGRESSOR = "'concrete_strength_rf_regression'"
NUMBER_PATTERN = r"'[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'"

_CLASS_NAMES = """['below_C12/15', 'C12/15', 'C16/20', 'C20/25', 'C25/30', 'C30/37', 'C35/45', 'C40/50', 'C45/55',
    'C50/60', 'C55/67', 'C60/75', 'C70/85', 'C80/95', 'C90/105', 'C100/115_plus']"""
_CLASS_LIMITS = "[12, 16, 20, 25, 30, 35, 40, 45, 50, 55, 60, 70, 80, 90, 100]"


def class_rank(strength: str) -> str:
    return f"len([low FOR low IN {_CLASS_LIMITS} IF low <= {strength}])::INTEGER"


def class_name(strength: str) -> str:
    return f"CASE WHEN isfinite({strength}) THEN {_CLASS_NAMES}[{class_rank(strength)} + 1] END"


def rank_of_class(name: str) -> str:
    return f"(list_position({_CLASS_NAMES}, {name}) - 1)"


def expand_list_to_columns(list_expr: str, aliases: str) -> str:
    """Build a SELECT list that expands `list_expr` into columns named by the comma-separated `aliases`."""
    return ", ".join(
        f"{list_expr}[{index}] AS {alias}"
        for index, alias in enumerate(aliases.split(", "), start=1)
    )


def build_csv_lines_cte(table: str) -> str:
    """Build the `lines` CTE, which splits non-blank lines into cells and flags each file's header."""
    return f"""lines AS (
    SELECT file_id, line_no = min(line_no) OVER (PARTITION BY file_id) AS is_header,
        regexp_extract_all(line_text || ',', '((?:[^,"]|"[^"]*")*),', 1) AS cells
    FROM {table} WHERE trim(line_text, ' ' || chr(9)) <> '')"""


def _build_bodies_cte(table: str) -> str:
    """Build the `bodies` CTE, which parses message values as JSON objects (null if invalid), ignoring trailing text."""
    return rf"""bodies AS (
    SELECT msg_partition, msg_offset, timezone('UTC', msg_ts) AS msg_ts, msg_value, try(decode(msg_key)) AS key_text,
        try_cast(nullif(regexp_extract(try(decode(msg_value)), '(?s)^\s*(\{{.*\}})', 1), '') AS JSON) AS body
    FROM {table})"""


def _extract_json_member(body: str, name: str) -> str:
    """Build SQL that extracts a JSON object member by name, using the last occurrence of a duplicate key."""
    return f"list_reverse(json_extract({body}, '$.*'))[list_position(list_reverse(json_keys({body})), {name})]"


def _text(name: str) -> str:
    return f"json_extract_string({_extract_json_member('body', repr(name))}, '$')"


def _parse_json_number(member: str) -> str:
    text = f"json_extract_string({member}, '$')"
    return f"""CASE WHEN json_type({member}) IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        OR {text} IN ('NaN', 'Infinity', '-Infinity') THEN try_cast({text} AS DOUBLE) END"""


CLEAN_TESTS_CTE = f"""clean_tests AS (
    SELECT *, [{FEATURES}]::DOUBLE[] AS features, {class_name("strength")} AS concrete_class
    FROM concrete_tests WHERE len([x FOR x IN [{FEATURES}, strength]::DOUBLE[] IF isfinite(x)]) = 9)"""

ARTICLES_CTE = """articles AS (
    SELECT article_id, url, shares, list_value(*COLUMNS(* EXCLUDE (article_id, url, shares))) AS features
    FROM news_articles),
feature_names AS (
    SELECT column_name AS feature, (row_number() OVER ())::INTEGER AS feature_no
    FROM (DESCRIBE SELECT * EXCLUDE (article_id, url, shares) FROM news_articles)),
examples AS (
    SELECT article_id, features, ln(1 + shares::DOUBLE) AS log_shares
    FROM articles WHERE len([x FOR x IN features IF isfinite(x)]) = len(features) AND shares > -1)"""

REQUESTS_CTE = f"""{_build_bodies_cte("model_requests")},
envelopes AS (
    SELECT * EXCLUDE (body), {_text("request_id")} AS request_id, {_text("model")} AS model,
        {_extract_json_member("body", "'payload'")} AS payload
    FROM bodies),
requests AS (
    SELECT * EXCLUDE (payload),
        [{_parse_json_number("member")} FOR member IN [{_extract_json_member("payload", "key")} FOR key IN {PAYLOAD_NAMES}]] AS features,
        CASE model WHEN {CLASSIFIER} THEN 'classification' WHEN {REGRESSOR} THEN 'regression' ELSE 'other' END AS route
    FROM envelopes),
judged AS (
    SELECT *, request_id IS NOT NULL AND list_count(features) = 8 AS complete, complete AND route <> 'other' AS answered
    FROM requests)"""

REPLIES_CTE = f"""{_build_bodies_cte("reply_archive")},
replies AS (
    SELECT * EXCLUDE (body), {_text("request_id")} AS request_id, {_text("model")} AS model,
        {_text("status")} AS status, {_text("prediction")} AS prediction_text,
        {_parse_json_number(_extract_json_member("body", "'prediction'"))} AS prediction,
        try_cast(try_cast({_text("probability")} AS JSON) AS DOUBLE[]) AS probability
    FROM bodies)"""

OUTCOMES_CTE = f"""{REPLIES_CTE},
last_replies AS (
    FROM replies QUALIFY 1 = row_number()
        OVER (PARTITION BY model, request_id ORDER BY msg_ts DESC, msg_partition DESC, msg_offset DESC)),
last_results AS (
    FROM lab_results QUALIFY 1 = row_number() OVER (PARTITION BY request_id ORDER BY reported_at DESC, result_id DESC)),
pairs AS (
    SELECT *, {class_name("strength")} AS actual_class
    FROM last_replies JOIN last_results USING (request_id) WHERE isfinite(strength)),
strength_pairs AS (FROM pairs WHERE model = {REGRESSOR} AND isfinite(prediction)),
class_pairs AS (
    SELECT actual_class, prediction_text AS predicted_class, probability
    FROM pairs WHERE model = {CLASSIFIER} AND prediction_text IS NOT NULL)"""
