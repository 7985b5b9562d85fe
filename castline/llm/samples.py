"""Bounded, deterministic sampling of labelled text for training the classifiers."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    char_length,
    col,
    greatest,
    lit,
    map_from_arrays,
    pmod,
    substring,
    try_element_at,
    xxhash64,
)

from castline.llm import tasks

MAX_LABELS = 1000

_HASH_RANGE = 2**52
# Oversample slightly so that a label is unlikely to fall short of its quota.
_OVERSAMPLING_FACTOR = 1.25


def label_counts(df: DataFrame) -> dict:
    """Count the rows for each non-null value of the `label` column."""
    counts = (
        df.dropna(subset="label")
        .groupBy("label")
        .count()
        .limit(MAX_LABELS + 1)
        .collect()
    )
    if len(counts) > MAX_LABELS:
        raise ValueError(f"there are more than {MAX_LABELS} different labels")
    return dict(sorted(counts))


def balanced_sample(df: DataFrame, counts: dict, max_rows: int) -> DataFrame:
    """Sample distinct rows by the hash in `draw`, splitting `max_rows` evenly across labels (at least one each).

    Rows are filtered before the shuffle, so only about `max_rows` of them are shuffled.
    """
    if not counts:
        return df.limit(0)
    quota = max(max_rows // len(counts), 1)
    thresholds = [
        int(min(_OVERSAMPLING_FACTOR * quota / count, 1) * _HASH_RANGE)
        for count in counts.values()
    ]
    threshold_by_label = map_from_arrays(lit(list(counts)), lit(thresholds))
    sampled_df = df.filter(
        pmod("draw", lit(_HASH_RANGE))
        < try_element_at(threshold_by_label, col("label"))
    ).distinct()
    row_number = F.row_number().over(Window.partitionBy("label").orderBy("draw"))
    return (
        sampled_df.withColumn("place", row_number)
        .filter(col("place") <= quota)
        .drop("place")
    )


def sample_excerpt(text_col: str, max_chars: int) -> Column:
    """Return `max_chars` characters from an offset derived from the text's hash, or the full text if it is shorter."""
    text = tasks.sanitize_text(text_col)
    n_offsets = greatest(char_length(text) - max_chars + 1, lit(1))
    return substring(
        text, (pmod(xxhash64(text), n_offsets) + 1).cast("int"), lit(max_chars)
    )
