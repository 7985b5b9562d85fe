from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from castline.plans.quick_models import fit_strength_linear_model
from castline.plans.specimens import load_clean_tests
from castline.sources import storage
from castline.sources.models import Releases, save_model
from castline.sources.stream_tables import SnapshotTable, UpsertTable
from castline.sources.tables import replace_table


def totals(rows):
    return rows.groupBy("key").agg(F.sum("n").alias("n"))


def test_scratch_folders_are_unique_and_under_checkpoint_dir(spark):
    first, second = (storage.create_scratch_folder(spark, "job") for _ in range(2))
    assert first != second and first.startswith(spark.conf.get("spark.checkpoint.dir"))


@pytest.mark.parametrize("master", ["yarn", "k8s://cluster", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.get_checkpoint_folder(session)


def test_folder_with_unrelated_files_is_not_overwritten(spark, tiny_data, tmp_path):
    (tmp_path / "thesis.txt").write_text("the only copy")
    with pytest.raises(FileExistsError, match="thesis.txt"):
        replace_table(spark.range(1), str(tmp_path))
    with pytest.raises(FileExistsError, match="thesis.txt"):
        save_model(
            spark,
            fit_strength_linear_model(load_clean_tests(spark, tiny_data)),
            str(tmp_path),
        )
    assert (tmp_path / "thesis.txt").exists()


def test_replace_table_only_overwrites_previous_output_not_used_as_input(
    spark, tmp_path
):
    unrelated_path = f"{tmp_path}/other"
    output_path = f"{tmp_path}/an earlier result"
    spark.range(3).write.parquet(unrelated_path)
    with pytest.raises(FileExistsError, match="not an earlier result"):
        replace_table(spark.range(1), unrelated_path)
    previous_df = replace_table(spark.range(2), output_path)
    with pytest.raises(FileExistsError, match="this job's input"):
        replace_table(previous_df.filter("id > 0"), output_path)
    assert (
        previous_df.count() == 2
        and replace_table(spark.read.parquet(unrelated_path), output_path).count() == 3
    )


def test_replace_table_succeeds_after_interrupted_write(spark, tmp_path):
    (tmp_path / "_temporary" / "0").mkdir(parents=True)
    assert replace_table(spark.range(2), str(tmp_path)).count() == 2


def test_incomplete_release_is_ignored(spark, tiny_data, tmp_path):
    model = fit_strength_linear_model(load_clean_tests(spark, tiny_data))
    Releases(spark, str(tmp_path)).publish(model)
    (tmp_path / "2" / "metadata").mkdir(parents=True)
    assert Releases(spark, str(tmp_path)).newest().version == 1
    assert (
        Releases(spark, str(tmp_path)).publish(model)
        == Releases(spark, str(tmp_path)).newest().version
        > 1
    )


def test_upsert_compacts_batches_and_is_idempotent(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), "key bigint, n bigint", totals, fan_in=2)
    assert table.read().collect() == []
    for batch_id in range(9):
        batch_df = spark.range(batch_id + 1).selectExpr("id AS key", "1L AS n")
        table.upsert(batch_df, batch_id)
        table.upsert(batch_df, batch_id)
        assert dict(table.read().collect()) == {
            key: batch_id + 1 - key for key in range(batch_id + 1)
        }
    assert storage.entries(spark, str(tmp_path)) == ["batches-0-7", "batches-8-8"]


def test_uncommitted_batch_is_ignored_and_rewritten_on_retry(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path), "key bigint, n bigint")

    def increment_count(snapshot_df):
        return totals(snapshot_df.union(spark.range(1).selectExpr("id", "1L")))

    table.update(0, increment_count)
    table.update(1, increment_count)
    (tmp_path / "batches-0-1" / "_SUCCESS").unlink()
    assert table.read().collect() == [(0, 1)]
    table.update(1, increment_count)
    assert table.read().collect() == [(0, 2)]


def test_cleanup_only_removes_superseded_snapshots_from_current_run(spark, tmp_path):
    SnapshotTable(spark, str(tmp_path), "id bigint").update(0, lambda _: spark.range(1))
    table = SnapshotTable(spark, str(tmp_path), "id bigint")
    for batch_id in range(1, 5):
        table.update(batch_id, lambda snapshot_df: snapshot_df)
    assert storage.entries(spark, str(tmp_path)) == [
        "batches-0-0",
        "batches-0-3",
        "batches-0-4",
    ]


def test_staged_table_is_removed_on_context_exit(spark):
    with storage.staged(spark.range(5), "job") as staged_df:
        files = staged_df.inputFiles()
        assert files and staged_df.count() == 5
    assert not any(storage.exists(spark, file) for file in files)
