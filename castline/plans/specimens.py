"""Prepare concrete tests for training: cleaning, strength classes, label encoding, feature vectors and holdout split."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, get, lit

from castline.domain import concrete
from castline.domain.concrete import STRENGTH_CLASSES
from castline.functions.draws import is_holdout
from castline.operators.labels import class_counts, label_dictionary, label_of
from castline.operators.profiling import profile_columns
from castline.sources.tables import read_table


def load_clean_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    return concrete.drop_invalid_tests(read_table(spark, data_dir, "concrete_tests"))


def concrete_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each measurement column: counts of values that cleaning rejects and summary statistics for the rest."""
    return profile_columns(
        read_table(spark, data_dir, "concrete_tests"), concrete.VALUES
    ).drop("place")


def strength_class_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each clean test with the name and rank of its strength class."""
    ranked_df = load_clean_tests(spark, data_dir).withColumn(
        "class_rank", STRENGTH_CLASSES.rank(col("strength"))
    )
    class_name = STRENGTH_CLASSES.name_of_rank(col("class_rank"))
    return ranked_df.select(
        "test_id", "strength", class_name.alias("concrete_class"), "class_rank"
    )


def strength_class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and share of clean tests in each strength class, sorted by class name."""
    counts_df = (
        strength_class_rows(spark, data_dir)
        .groupBy("class_rank")
        .agg(count("*").alias("n_rows"))
    )
    return counts_df.select(
        STRENGTH_CLASSES.name_of_rank(col("class_rank")).alias("concrete_class"),
        "class_rank",
        "n_rows",
        (col("n_rows") / F.sum("n_rows").over(Window.partitionBy())).alias("share"),
    ).orderBy("concrete_class")


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag a random 20% of the clean tests as the holdout set. The split is deterministic across runs and clusters."""
    return load_clean_tests(spark, data_dir).select(
        "test_id", is_holdout("test_id").alias("held_out")
    )


def class_label_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the strength classes by frequency, matching the order of the probabilities in replies."""
    return label_dictionary(strength_class_rows(spark, data_dir), "concrete_class")


def class_label_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label-encode lab results with the training dictionary, then decode them. Unknown classes share an extra label."""
    classes = list(class_counts(strength_class_rows(spark, data_dir), "concrete_class"))
    return (
        concrete.with_strength_class(read_table(spark, data_dir, "lab_results"))
        .select(
            "result_id",
            "concrete_class",
            label_of(col("concrete_class"), classes).alias("label"),
        )
        .withColumn("decoded_class", get(lit(classes).cast("array<string>"), "label"))
    )


def concrete_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble each test's eight features in model input order, with NaN for missing values."""
    feature_exprs = [
        f"coalesce(double({name}), double('NaN'))" for name in concrete.FEATURES
    ]
    return read_table(spark, data_dir, "concrete_tests").selectExpr(
        "test_id",
        f"array({', '.join(feature_exprs)}) AS features",
        " + ".join(f"int(isnan({expr}))" for expr in feature_exprs) + " AS n_missing",
    )
