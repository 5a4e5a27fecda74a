from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from lexweave.lineage import checkpoint_root, checkpoint_frame, scratch_folder
from lexweave.session import (
    RETAINED_VERSIONS,
    get_hot_key_threshold,
    create_iterative_session,
    bind_to_session,
    settings_changed,
)
from lexweave.sources.lines import write_lines
from lexweave.sources.store import load_or_compute, store_table
from lexweave.sources.versions import FULL, MergedTable, VersionedTable
from tests.compare import assert_rows, get_executed_plan
from tests.samples import read_text, write_text


def test_store_table_overwrites_existing_table(spark, tmp_path):
    store_table(spark.range(100), str(tmp_path))
    rows = [(None, []), ("", None), ("é", [""])]
    store_table(spark.createDataFrame(rows, "a string, b array<string>"), str(tmp_path))
    assert_rows(spark.read.parquet(str(tmp_path)), rows)


def test_load_or_compute_skips_recomputation_only_when_reuse_is_enabled(
    spark, tmp_path
):
    table_path = str(tmp_path / "table")
    assert (
        load_or_compute(spark, table_path, lambda: spark.range(1), reuse=True).count()
        == 1
    )
    assert load_or_compute(spark, table_path, pytest.fail, reuse=True).count() == 1
    assert (
        load_or_compute(spark, table_path, lambda: spark.range(2), reuse=False).count()
        == 2
    )


def test_uncommitted_write_is_not_reused(spark, tmp_path):
    store_table(spark.range(1), str(tmp_path))
    (tmp_path / "_SUCCESS").unlink()
    assert (
        load_or_compute(
            spark, str(tmp_path), lambda: spark.range(3), reuse=True
        ).count()
        == 3
    )


def test_output_is_overwritten_only_when_replace_is_enabled(spark, tmp_path):
    write_lines(spark.range(3), F.lit("old"), str(tmp_path))
    with pytest.raises(FileExistsError):
        write_lines(spark.range(1), F.lit("new"), str(tmp_path))
    write_lines(spark.range(1), F.lit("new"), str(tmp_path), replace=True)
    assert read_text(tmp_path) == ["new"]


def test_directory_with_unrelated_files_is_not_overwritten(spark, tmp_path):
    notes_path = Path(write_text(tmp_path / "notes.txt", "keep"))
    with pytest.raises(FileExistsError, match="notes.txt"):
        store_table(spark.range(1), str(tmp_path))
    assert notes_path.exists()


def test_versioned_table_is_idempotent_per_tag_and_ignores_uncommitted_writes(
    spark, tmp_path
):
    table = VersionedTable(spark, str(tmp_path), "id long")
    assert table.read().isEmpty()
    table.append("a", spark.range(0, 1))
    table.replace("b", spark.range(1, 2))
    table.append("c", spark.range(2, 3))
    table.append("c", spark.range(3, 4))
    table.replace("d", spark.range(4, 5))
    Path(table.versions()[-1].folder, "_SUCCESS").unlink()

    reopened_table = VersionedTable(spark, str(tmp_path), "id long")
    assert_rows(reopened_table.read(), [(1,), (2,)])
    reopened_table.replace("d", spark.range(5, 6))
    assert_rows(reopened_table.read(), [(5,)])
    with pytest.raises(ValueError, match="tag"):
        reopened_table.append("../e", spark.range(1))


def test_merged_table_compaction_preserves_totals(spark, tmp_path):
    def sum_by_id(df):
        return df.groupBy("id").agg(F.sum("n").alias("n"))

    table = MergedTable(spark, str(tmp_path), "id long, n long", sum_by_id)
    for size in [*range(1, 9), 3, 7]:
        table.merge(str(size), spark.range(size).withColumn("n", F.lit(1).cast("long")))
    assert [version.kind == FULL for version in table.live_versions()] == [True, False]
    assert_rows(table.current(), [(key, 8 - key) for key in range(8)])


def test_iterative_sessions_preserve_partitioning_and_isolate_conf(spark, as_if_large):
    original_conf = spark.conf.getAll
    for session, n_partitions in [
        (create_iterative_session(spark, n), n) for n in (3, 5)
    ]:
        df = checkpoint_frame(
            bind_to_session(session, spark.range(50).repartition("id"))
        )
        assert "Exchange" not in get_executed_plan(df.groupBy("id").count())
        assert (
            df.rdd.getNumPartitions() == n_partitions
            and get_hot_key_threshold(session) == 5
        )
        assert bind_to_session(spark, df).sparkSession is spark
    assert spark.conf.getAll == original_conf


def test_retention_purges_only_expired_versions_from_same_writer(spark, tmp_path):
    VersionedTable(spark, str(tmp_path), "id long").replace("inherited", spark.range(1))
    table = VersionedTable(spark, str(tmp_path), "id long")
    with settings_changed(spark, {RETAINED_VERSIONS: "1"}):
        for size, write in enumerate(
            [table.replace, table.append, table.replace, table.replace], 2
        ):
            write(f"v{size}", spark.range(size))
    assert [table.read([version]).count() for version in table.versions()] == [
        1,
        0,
        0,
        4,
        5,
    ]
    assert VersionedTable(spark, str(tmp_path), "id long").has("v2")


def test_write_fails_when_success_markers_are_disabled(spark, tmp_path):
    no_marker_conf = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}
    with settings_changed(spark, no_marker_conf), pytest.raises(
        OSError, match="success marker"
    ):
        VersionedTable(spark, str(tmp_path), "id long").append("first", spark.range(1))


def make_fake_session(master: str, conf: dict):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None, chosen=[])
    context.setCheckpointDir = context.chosen.append
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_cluster_uses_configured_checkpoint_dir():
    session = make_fake_session("yarn", {"spark.checkpoint.dir": "hdfs:///shared/"})
    assert scratch_folder(session, "test").startswith("hdfs:///shared/test-")
    assert session.sparkContext.chosen == ["hdfs:///shared/"]


def test_cluster_does_not_fall_back_to_local_checkpoint_dir():
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        checkpoint_root(make_fake_session("yarn", {}))
