"""Turn raw documents into training sequences: filter by quality and language, deduplicate, and pack.

Each stage takes the session, the previous stage's output, and the data directory. The filtering stages return a subset
of their input rows unchanged, preserving all columns. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from castline.llm import frames, jaccard_join, language_id, quality, queries
from castline.sources import storage
from castline.sources.tables import read_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a classifier trained on the `labels` table. Keep all rows if there are no labels."""
    model = quality.train_quality_model(docs, read_table(spark, sf_dir, "labels"))
    return quality.drop_low_quality(docs, model)


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches no language learned from the `lang` column."""
    return language_id.drop_unidentified(docs, language_id.train_language_model(docs))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping one row with the lowest id per cluster of exact and near duplicates."""
    return jaccard_join.drop_near_duplicates(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a training sequence. Null text is treated as an empty document."""
    return queries.packing_plan(docs)


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("language_id", keep_known_languages),
    ("ngram_jaccard_join", keep_one_of_each_group),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each result as Parquet for the next stage to read."""
    docs = read_table(spark, sf_dir, "documents")
    *filters, (last_name, last_stage) = STAGES
    with frames.scratch_tables("corpus") as materialize:
        for _, stage in filters:
            docs = materialize(stage(spark, docs, sf_dir))
        return storage.materialize(last_stage(spark, docs, sf_dir), last_name)
