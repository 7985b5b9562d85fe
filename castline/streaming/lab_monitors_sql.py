"""DuckDB reference queries for the output of the lab monitors once all input is processed."""

from castline.plans.ingest_sql import CONCRETE_CSV_INGEST
from castline.sources.tables_sql import class_name

STREAM_CLASS_DISTRIBUTION = f"""
SELECT {class_name("strength")} AS concrete_class, count(*) AS n_rows, count(DISTINCT file_id) AS n_files,
    avg(strength) AS mean_strength
FROM ({CONCRETE_CSV_INGEST}) GROUP BY concrete_class
"""
