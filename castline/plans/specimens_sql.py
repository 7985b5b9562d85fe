"""DuckDB reference queries for the jobs that prepare the concrete tests."""

from castline.sources.tables_sql import (
    CLEAN_TESTS_CTE,
    FEATURES,
    class_name,
    class_rank,
)

CONCRETE_COLUMN_PROFILE = " UNION ALL ".join(f"""
SELECT '{name}' AS column_name, count(*) AS n_rows, count(*) - count(x) AS n_null,
    count(*) FILTER (isnan(x)) AS n_nan, count(*) FILTER (isinf(x)) AS n_infinite, min(finite) AS min_value,
    max(finite) AS max_value, avg(finite) AS mean_value, stddev_samp(finite) AS std_dev
FROM (SELECT {name}::DOUBLE AS x, CASE WHEN isfinite(x) THEN x END AS finite FROM concrete_tests)
""" for name in [*FEATURES.split(", "), "strength"])

STRENGTH_CLASS_ROWS = f"""
WITH {CLEAN_TESTS_CTE}
SELECT test_id, strength, concrete_class, {class_rank("strength")} AS class_rank FROM clean_tests
"""

STRENGTH_CLASS_DISTRIBUTION = f"""
SELECT concrete_class, class_rank, count(*) AS n_rows, count(*) / sum(count(*)) OVER () AS share
FROM ({STRENGTH_CLASS_ROWS}) GROUP BY concrete_class, class_rank ORDER BY concrete_class
"""

CLASS_LABEL_DICTIONARY = f"""
WITH {CLEAN_TESTS_CTE}
SELECT concrete_class, (row_number() OVER (ORDER BY count(*) DESC, concrete_class) - 1)::INTEGER AS label,
    count(*) AS n_rows
FROM clean_tests GROUP BY concrete_class
"""

CLASS_LABEL_ENCODE = f"""
WITH known AS ({CLASS_LABEL_DICTIONARY}),
measured AS (SELECT result_id, {class_name("strength")} AS concrete_class FROM lab_results)
SELECT result_id, measured.concrete_class, coalesce(label, (SELECT count(*) FROM known))::INTEGER AS label,
    known.concrete_class AS decoded_class
FROM measured LEFT JOIN known ON measured.concrete_class = known.concrete_class
"""

CONCRETE_FEATURE_VECTORS = f"""
SELECT test_id, features, len([x FOR x IN features IF isnan(x)])::INTEGER AS n_missing
FROM (SELECT test_id, [coalesce(x, 'NaN'::DOUBLE) FOR x IN [{FEATURES}]::DOUBLE[]] AS features FROM concrete_tests)
"""
