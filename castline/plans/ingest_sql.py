"""DuckDB SQL reference queries for the CSV jobs."""

from castline.sources.tables_sql import (
    FEATURES,
    NUMBER_PATTERN,
    PAYLOAD_NAMES,
    build_csv_lines_cte,
    expand_list_to_columns,
)

_REQUIRED_HEADERS = f"list_append({PAYLOAD_NAMES}, 'Strength')"
_TRIMMED_CELLS = """[trim(cell, ' "' || chr(9)) FOR cell IN cells]"""

_HEADERS_CTE = f"""{build_csv_lines_cte("concrete_csv")},
headers AS (SELECT file_id, [trim(cell, '"') FOR cell IN cells] AS names FROM lines WHERE is_header)"""

CONCRETE_CSV_HEADER_CHECK = f"""
WITH {_HEADERS_CTE},
sizes AS (SELECT file_id, count(*) - 1 AS n FROM lines GROUP BY file_id)
SELECT file_id, coalesce(len(names), 0)::INTEGER AS n_columns,
    [wanted FOR wanted IN {_REQUIRED_HEADERS} IF NOT list_contains(coalesce(names, []), wanted)] AS missing_columns,
    len(missing_columns) = 0 AS accepted, coalesce(n, 0) AS n_rows
FROM (SELECT DISTINCT file_id FROM concrete_csv) LEFT JOIN headers USING (file_id) LEFT JOIN sizes USING (file_id)
"""

CONCRETE_CSV_INGEST = f"""
WITH {_HEADERS_CTE},
picked AS (
    SELECT file_id, [{_TRIMMED_CELLS}[list_position(names, wanted)] FOR wanted IN {_REQUIRED_HEADERS}] AS texts
    FROM lines JOIN headers USING (file_id) WHERE NOT is_header),
typed AS (
    SELECT file_id, [try_cast(x AS DOUBLE) FOR x IN texts IF regexp_full_match(x, {NUMBER_PATTERN})] AS numbers FROM picked)
SELECT file_id, {expand_list_to_columns("numbers", FEATURES + ", strength")}
FROM typed WHERE len([x FOR x IN numbers IF isfinite(x)]) = 9
"""

CONCRETE_CSV_SCHEMA = f"""
WITH {_HEADERS_CTE},
named AS (SELECT file_id, names, generate_subscripts(names, 1) AS column_no, unnest(names) AS column_name FROM headers),
placed AS (
    SELECT file_id, generate_subscripts(cells, 1) AS column_no, trim(unnest(cells), '"') AS x,
        unnest({_TRIMMED_CELLS}) AS bare
    FROM lines WHERE NOT is_header),
filled AS (
    SELECT file_id, column_no, count(*) AS n, bool_and(regexp_full_match(x, '[+-]?[0-9]+')) AS integers,
        bool_and(x IN ('NaN', 'Inf', '-Inf')
            OR regexp_full_match(bare, {NUMBER_PATTERN}) AND isfinite(try_cast(bare AS DOUBLE))) AS doubles
    FROM placed WHERE x <> '' GROUP BY file_id, column_no)
SELECT file_id, column_no::INTEGER AS column_no, column_name,
    list_contains({_REQUIRED_HEADERS}, column_name) AND list_position(names, column_name) = column_no AS is_required,
    CASE WHEN integers THEN 'integer' WHEN doubles THEN 'double' ELSE 'string' END AS inferred_type,
    coalesce(n, 0) AS n_values
FROM named LEFT JOIN filled USING (file_id, column_no)
"""

NEWS_CSV_SCHEMA = f"""
WITH {build_csv_lines_cte("news_csv")},
placed AS (SELECT file_id, is_header, generate_subscripts(cells, 1) AS column_no, unnest({_TRIMMED_CELLS}) AS x FROM lines),
names AS (FROM placed WHERE is_header AND file_id = (SELECT min(file_id) FROM lines)),
filled AS (
    SELECT column_no, count(*) AS n_filled, bool_and(regexp_full_match(x, '[+-]?[0-9]+')) AS integers,
        bool_and(x IN ('NaN', 'Inf', '-Inf') OR regexp_full_match(x, {NUMBER_PATTERN}) AND isfinite(try_cast(x AS DOUBLE)))
            AS doubles
    FROM placed WHERE NOT is_header AND x <> '' GROUP BY column_no)
SELECT column_no::INTEGER AS column_no, x AS column_name,
    CASE WHEN integers THEN 'integer' WHEN doubles THEN 'double' ELSE 'string' END AS inferred_type,
    (SELECT count(*) FROM lines WHERE NOT is_header) AS n_rows,
    (SELECT count(*) FROM lines WHERE NOT is_header) - coalesce(n_filled, 0) AS n_empty
FROM names LEFT JOIN filled USING (column_no)
"""
