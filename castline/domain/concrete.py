"""Concrete compression test dataset: the features are mix and age, and the target is compressive strength."""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from castline.functions.bands import Bands
from castline.functions.numeric import all_finite

# Maps each feature column to its name in CSV headers and request payloads, in canonical order.
PAYLOAD_NAMES = {
    "cement": "Cement",
    "blast_furnace_slag": "BlastFurnaceSlag",
    "fly_ash": "FlyAsh",
    "water": "Water",
    "superplasticizer": "Superplasticizer",
    "coarse_aggregate": "CoarseAggregate",
    "fine_aggregate": "FineAggregate",
    "age": "Age",
}
HEADER_NAMES = {**PAYLOAD_NAMES, "strength": "Strength"}

FEATURES = tuple(PAYLOAD_NAMES)
INGREDIENTS = tuple(name for name in FEATURES if name != "age")
VALUES = tuple(HEADER_NAMES)

# Model names used in scoring requests.
CLASSIFIER_NAME = "concrete_strength_rf_classification"
REGRESSOR_NAME = "concrete_strength_rf_regression"
MODEL_NAMES = (CLASSIFIER_NAME, REGRESSOR_NAME)

# The EN 206 compressive strength classes, each with its minimum cylinder strength in MPa.
STRENGTH_CLASSES = Bands(
    (
        (-math.inf, "below_C12/15"),
        (12, "C12/15"),
        (16, "C16/20"),
        (20, "C20/25"),
        (25, "C25/30"),
        (30, "C30/37"),
        (35, "C35/45"),
        (40, "C40/50"),
        (45, "C45/55"),
        (50, "C50/60"),
        (55, "C55/67"),
        (60, "C60/75"),
        (70, "C70/85"),
        (80, "C80/95"),
        (90, "C90/105"),
        (100, "C100/115_plus"),
    )
)


def drop_invalid_tests(tests_df: DataFrame) -> DataFrame:
    """Keep only the tests whose eight features and strength are all finite."""
    return tests_df.filter(all_finite(VALUES))


def with_strength_class(df: DataFrame) -> DataFrame:
    """Add a `concrete_class` column derived from `strength`; it is null unless the strength is finite."""
    return df.withColumn("concrete_class", STRENGTH_CLASSES.name(col("strength")))
