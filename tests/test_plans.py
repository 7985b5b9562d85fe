"""Test the physical plan properties that the jobs rely on to scale."""

import re

import pytest

from castline.operators.routing import get_valid_requests
from castline.plans import articles, ingest, quality, specimens, traffic
from castline.sources.tables import read_table


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "job",
    [
        specimens.strength_class_rows,
        specimens.holdout_split,
        specimens.class_label_encode,
        specimens.concrete_feature_vectors,
        articles.keyed_holdout_split,
        articles.news_training_vectors,
        articles.news_invalid_rows,
        articles.news_scaled_features,
        traffic.request_decode,
        quality.reply_decode,
    ],
)
def test_row_wise_jobs_avoid_shuffles_and_python_udfs(spark, tiny_data, plan_of, job):
    assert not re.search("Exchange|Python|InArrow", plan_of(job(spark, tiny_data)))


def test_request_payload_is_parsed_once(spark, tiny_data, plan_of):
    plan = plan_of(get_valid_requests(read_table(spark, tiny_data, "model_requests")))
    assert plan.count("StructField(Cement") == 1


def test_scans_prune_unused_columns(spark, tiny_data, plan_of):
    assert "ReadSchema: struct<article_id:bigint,url:string>" in plan_of(
        articles.keyed_holdout_split(spark, tiny_data)
    )
    assert "ReadSchema: struct<msg_key:binary>" in plan_of(
        traffic.request_heavy_keys(spark, tiny_data)
    )


def test_metrics_join_aggregates_before_shuffle_without_broadcast(
    spark, tiny_data, plan_of
):
    plan = plan_of(quality.regression_metrics(spark, tiny_data))
    assert (
        plan.count("partial_max(struct(")
        == plan.count("Exchange hashpartitioning")
        == 2
    )
    assert "Broadcast" not in plan


def test_sketches_are_shuffled_by_column(spark, tiny_data, plan_of):
    exchanges = re.findall(
        r"Exchange (\w+\(?\w*)",
        plan_of(articles.news_feature_quantiles(spark, tiny_data)),
    )
    assert exchanges == ["hashpartitioning(place"] * 2


def test_header_detection_avoids_sort(spark, tiny_data, plan_of):
    assert "Sort" not in plan_of(ingest.concrete_csv_header_check(spark, tiny_data))


def test_schema_inference_aggregates_by_file_and_column_before_shuffle(
    spark, tiny_data, plan_of
):
    plan = plan_of(ingest.concrete_csv_schema(spark, tiny_data))
    assert re.search(
        r"Exchange hashpartitioning\(file_id.*\n.* HashAggregate.*partial_max\(type",
        plan,
    )


def test_largest_errors_apply_window_group_limit_before_shuffle(
    spark, tiny_data, plan_of
):
    assert re.search(
        r"WindowGroupLimit .* Partial",
        plan_of(quality.largest_prediction_errors(spark, tiny_data)),
    )
