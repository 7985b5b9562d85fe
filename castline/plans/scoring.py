"""Batch scoring with saved models."""

import logging
from functools import partial

from pyspark.ml import PipelineModel
from pyspark.ml.feature import IndexToString
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    expm1,
    inline,
    isnull,
    lit,
    struct,
    when,
)

from castline.domain import concrete, news
from castline.domain.naming import outside_names, with_column_names
from castline.functions.numeric import (
    all_finite,
    all_not_null,
    filter_names_by_value,
    quoted,
)
from castline.operators.columns import to_finite_double, require_columns
from castline.operators.fitting import input_columns
from castline.operators.routing import get_valid_requests
from castline.plans.ingest import load_news
from castline.plans.quick_models import (
    class_forest,
    fit_log_shares_forest,
    strength_forest,
)
from castline.plans.specimens import load_clean_tests
from castline.session import run_concurrently
from castline.sources.csv_files import read_csv_files
from castline.sources.models import (
    load_model,
    load_scorer,
    read_note,
    save_model,
    stage_names,
)
from castline.sources.storage import create_scratch_folder, staged
from castline.sources.tables import read_table, replace_table, table_path

log = logging.getLogger(__name__)

# Standard ages for concrete strength testing, in days.
STANDARD_AGES = (3, 7, 28, 56, 90)


def with_prediction(
    df: DataFrame, model: PipelineModel, output_column: str = "prediction"
) -> DataFrame:
    """Add the predicted class name or value as `output_column`, dropping the model's intermediate columns."""
    require_columns(df.columns, input_columns(model))
    scored_df = model.transform(df)
    prediction_column = (
        "predicted_class" if "probability" in scored_df.columns else "prediction"
    )
    return scored_df.selectExpr(
        *map(quoted, df.columns), f"{prediction_column} AS {quoted(output_column)}"
    )


def score_table(
    df: DataFrame, model_path: str, destination: str, list_bad_cells: bool = False
) -> DataFrame:
    """Add a saved model's `prediction` to `df` and overwrite the table at `destination` with the result.

    Features may be typed or strings. Rows with a feature that is not a finite number get a null prediction, and
    their count is logged. `list_bad_cells` adds `bad_columns`, which lists the invalid features, followed by the
    target if it is invalid. The target is only checked if the model records one and it is present in `df`.
    """
    model = load_scorer(df.sparkSession, model_path).pipeline
    features = input_columns(model)
    df = with_column_names(df, features).drop(
        "prediction", *(["bad_columns"] if list_bad_cells else [])
    )
    require_columns(df.columns, features)
    target = read_note(df.sparkSession, model_path).get("target")
    columns_to_check = {name: col(quoted(name)) for name in features}
    numeric_columns = [to_finite_double(df, name).alias(name) for name in features]
    if target in df.columns:
        columns_to_check[target] = col("_actual")
        numeric_columns.append(to_finite_double(df, target).alias("_actual"))
    scored_df = with_prediction(
        df.select(struct("*").alias("_given"), *numeric_columns), model
    )
    error_columns = (
        [
            filter_names_by_value(
                array(*columns_to_check.values()), columns_to_check, isnull
            ).alias("bad_columns")
        ]
        if list_bad_cells
        else []
    )
    prediction = when(all_not_null(features), col("prediction")).alias("prediction")
    output_df = replace_table(
        scored_df.select("_given.*", *error_columns, prediction), destination
    )
    if n_unscored := output_df.filter(col("prediction").isNull()).count():
        log.warning(
            "Rows not scored, as a feature is missing, not finite or text that is no number: %d",
            n_unscored,
        )
    return output_df


def describe_model(spark: SparkSession, model_path: str) -> dict:
    """Describe a saved model for clients: version, stages, payload fields and class labels in probability order."""
    model = load_model(spark, model_path)
    classes = [
        stage.getLabels()
        for stage in model.pipeline.stages
        if isinstance(stage, IndexToString)
    ]
    return {
        "version": model.version,
        "stages": stage_names(model.pipeline),
        "payload": list(outside_names(input_columns(model.pipeline)).values()),
        "classes": classes[0] if classes else None,
    }


def backfill_requests(
    messages_df: DataFrame, classifier_path: str, regressor_path: str, destination: str
) -> DataFrame:
    """Score every valid request with both saved models and overwrite the table at `destination`."""
    spark = messages_df.sparkSession
    load_jobs = [
        partial(load_scorer, spark, path) for path in (classifier_path, regressor_path)
    ]
    classifier, regressor = run_concurrently(spark, load_jobs)
    scored_df = with_prediction(
        get_valid_requests(messages_df), regressor.pipeline, "predicted_strength"
    )
    scored_df = with_prediction(scored_df, classifier.pipeline, "predicted_class")
    models_agree = concrete.STRENGTH_CLASSES.name(col("predicted_strength")) == col(
        "predicted_class"
    )
    columns = [
        "msg_partition",
        "msg_offset",
        "request_id",
        "predicted_class",
        "predicted_strength",
    ]
    return replace_table(
        scored_df.select(*columns, models_agree.alias("agrees")), destination
    )


def score_articles(
    articles_df: DataFrame, model_path: str, destination: str
) -> DataFrame:
    """Score every article with finite features and overwrite the table at `destination`."""
    model = load_scorer(articles_df.sparkSession, model_path).pipeline
    scored_df = with_prediction(articles_df, model).filter(
        all_finite(input_columns(model))
    )
    predicted_shares = expm1("prediction").alias("predicted_shares")
    return replace_table(
        scored_df.select(
            "article_id", news.log_shares(), "prediction", predicted_shares
        ),
        destination,
    )


def save_concrete_forests(tests_df: DataFrame, output_dir: str) -> list[str]:
    """Train and save both concrete random forests, returning the classifier and regressor paths."""
    spark = tests_df.sparkSession
    jobs = [
        lambda: save_model(spark, class_forest(tests_df), f"{output_dir}/classifier"),
        lambda: save_model(spark, strength_forest(tests_df), f"{output_dir}/regressor"),
    ]
    return run_concurrently(spark, jobs)


def batch_score_requests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score the stored requests with both concrete random forests and flag whether the predictions agree."""
    output_dir = output_dir or create_scratch_folder(spark, "backfill")
    model_paths = save_concrete_forests(load_clean_tests(spark, data_dir), output_dir)
    return backfill_requests(
        read_table(spark, data_dir, "model_requests"),
        *model_paths,
        f"{output_dir}/scores",
    )


def batch_score_news(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train on the news CSV files, then predict log shares and share counts for the articles table."""
    output_dir = output_dir or create_scratch_folder(spark, "news-scores")
    load_result = load_news(
        read_csv_files(spark, table_path(data_dir, "news_csv")), news.CSV_COLUMNS
    )
    with staged(
        load_result.usable().drop("file_id", "line_no", "url"), "news-examples"
    ) as train_df:
        model = fit_log_shares_forest(
            train_df.select("*", news.log_shares()),
            news.feature_names(train_df.columns),
        )
    model_path = save_model(spark, model, f"{output_dir}/model")
    return score_articles(
        read_table(spark, data_dir, "news_articles"), model_path, f"{output_dir}/scores"
    )


def model_save_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each clean test with both forests before and after a save/load round trip, as a release check.

    Each model overwrites the other to expose any stale files left by the replaced model.
    """
    tests_df = load_clean_tests(spark, data_dir)
    classifier, regressor = run_concurrently(
        spark, [partial(class_forest, tests_df), partial(strength_forest, tests_df)]
    )

    def overwrite_and_reload(
        model: PipelineModel, previous_model: PipelineModel
    ) -> PipelineModel:
        path = save_model(
            spark, previous_model, f"{create_scratch_folder(spark, 'reload')}/model"
        )
        return load_model(spark, save_model(spark, model, path)).pipeline

    reload_jobs = [
        partial(overwrite_and_reload, classifier, regressor.copy()),
        partial(overwrite_and_reload, regressor, classifier.copy()),
    ]
    loaded_classifier, loaded_regressor = run_concurrently(spark, reload_jobs)
    models = {
        "class_before": classifier,
        "class_after": loaded_classifier,
        "strength_before": regressor,
        "strength_after": loaded_regressor,
    }
    scored_df = tests_df.withColumnRenamed("strength", "measured")
    for name, model in models.items():
        scored_df = with_prediction(scored_df, model, name)
    labelled_df = concrete.with_strength_class(
        scored_df.withColumnRenamed("measured", "strength")
    )
    return labelled_df.select("test_id", "strength", "concrete_class", *models)


def strength_age_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tested mix's predicted strength at the standard ages, with its mean measured strength, if any."""
    tests_df = load_clean_tests(spark, data_dir)

    def aggregate_at_age(age: int) -> Column:
        strength = when(col("age") == age, col("strength"))
        return struct(
            lit(age).alias("age"),
            count(strength).alias("n_tests"),
            avg(strength).alias("measured_strength"),
        )

    mixes_df = tests_df.groupBy(*concrete.INGREDIENTS).agg(
        F.min("test_id").alias("mix_id"),
        array(*map(aggregate_at_age, STANDARD_AGES)).alias("curve"),
    )
    points_df = mixes_df.select("mix_id", *concrete.INGREDIENTS, inline("curve"))
    return with_prediction(points_df, strength_forest(tests_df)).drop(
        *concrete.INGREDIENTS
    )
