"""Test Parquet table updates and scratch storage."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import expr, lit
from balancete.sources import files
from balancete.sources import warehouse as warehouse_module
from balancete.sources.scratch import materialize, scratch_location, short_lived_copies
from balancete.sources.tables import PAYLOADS, Table
from balancete.sources.warehouse import Warehouse
from tests.support import assert_rows, make_df, write_rows

NOTES = Table("notes", "topic string, revision int", ("topic",))
LATEST_NOTES = Table("notes", NOTES.schema, NOTES.key, precedence=("revision",))
BUCKETED_NOTES = Table(
    "notes", NOTES.schema, NOTES.key, bucketed_by="topic", ids=("revision",)
)


@pytest.fixture
def warehouse(spark, tmp_path):
    write_rows(
        tmp_path / "source" / "notes.parquet", NOTES, [("a", 5), ("b", 5), (None, 5)]
    )
    return Warehouse(spark, str(tmp_path / "source"), str(tmp_path / "output"))


def make_notes_df(spark, *rows):
    return make_df(spark, NOTES.schema, rows)


def test_upserts_replace_and_delete_all_rows_for_a_key_across_compactions(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(warehouse_module, "FEW_CHANGE_FOLDERS", 2)
    warehouse.upsert(NOTES, make_notes_df(spark, ("a", 1), ("a", 2), ("c", 1)))
    warehouse.upsert(
        NOTES,
        make_notes_df(spark, (None, 6)),
        clear=make_notes_df(spark, ("b", 0), (None, 0)),
    )
    warehouse.upsert(NOTES, make_notes_df(spark, ("c", 2), (None, 7)))
    assert_rows(warehouse.read(NOTES), [("a", 1), ("a", 2), ("c", 2), (None, 7)])
    assert_rows(
        warehouse.read(NOTES, within=make_df(spark, "topic string", [("b",), ("c",)])),
        [("c", 2)],
    )

    warehouse.upsert(NOTES, make_notes_df(spark, ("a", 3), ("b", 1)))
    warehouse.insert(NOTES, make_notes_df(spark, ("d", 1)))
    assert_rows(
        warehouse.read(NOTES), [("a", 3), ("b", 1), ("c", 2), ("d", 1), (None, 7)]
    )
    write_types = [
        folder.name.partition("-")[2]
        for folder in sorted(Path(warehouse.output, "notes").iterdir())
    ]
    assert write_types == ["changes", "changes", "whole", "changes", "changes"]


def test_precedence_columns_override_write_order(spark, warehouse):
    warehouse.upsert(LATEST_NOTES, make_notes_df(spark, ("a", 9), ("b", 1)))
    warehouse.upsert(LATEST_NOTES, make_notes_df(spark, ("a", 7), (None, 6)))
    assert_rows(warehouse.read(LATEST_NOTES), [("a", 9), ("b", 5), (None, 6)])


@pytest.mark.parametrize("topics", [[], ["a"], ["a", None], ["a", "b", "x"]])
def test_filtered_read_returns_matching_rows_before_and_after_bucketing(
    spark, warehouse, topics
):
    warehouse.upsert(BUCKETED_NOTES, make_notes_df(spark, ("c", 5), ("b", 5)))
    keys_df = make_df(spark, "topic string", [(topic,) for topic in topics])
    expected = [(topic, 5) for topic in topics if topic != "x"]
    assert_rows(warehouse.read(BUCKETED_NOTES, within=keys_df), expected)
    warehouse.replace(BUCKETED_NOTES, warehouse.read(BUCKETED_NOTES))
    assert_rows(warehouse.read(BUCKETED_NOTES, within=keys_df), expected)
    assert len(warehouse.read(BUCKETED_NOTES, within=keys_df).inputFiles()) <= len(
        topics
    )


def test_max_id_is_persisted_with_each_write_and_never_decreases(spark, warehouse):
    assert warehouse.greatest_id(BUCKETED_NOTES, "revision") == 5
    warehouse.upsert(BUCKETED_NOTES, make_notes_df(spark, ("a", 9)))
    warehouse.upsert(BUCKETED_NOTES, make_notes_df(spark))
    warehouse.replace(BUCKETED_NOTES, make_notes_df(spark, ("a", 1)))
    assert (
        Warehouse(spark, warehouse.source, warehouse.output).greatest_id(
            BUCKETED_NOTES, "revision"
        )
        == 9
    )


def test_failed_write_leaves_table_and_earlier_snapshots_unchanged(spark, warehouse):
    warehouse.replace(NOTES, make_notes_df(spark, ("a", 1)))
    snapshot_df = warehouse.read(NOTES)
    failing_df = spark.range(4).select(
        lit("x").alias("topic"),
        expr("if(id < 3, 1, raise_error('lost'))").alias("revision"),
    )
    with pytest.raises(Exception, match="lost"):
        warehouse.replace(NOTES, failing_df)
    write_rows(
        Path(warehouse.output, "notes", "000007-whole", "part-0.parquet"),
        NOTES,
        [("half written", 1)],
    )
    assert_rows(warehouse.read(NOTES), [("a", 1)])

    warehouse.upsert(NOTES, make_notes_df(spark, ("a", 2)))
    assert_rows(warehouse.read(NOTES), [("a", 2)])
    assert_rows(snapshot_df, [("a", 1)])


def test_only_warehouse_managed_tables_may_be_missing(spark, tmp_path):
    assert Warehouse(spark, str(tmp_path)).read(NOTES).isEmpty()
    with pytest.raises(AnalysisException):
        Warehouse(spark, str(tmp_path)).read(PAYLOADS)
    with pytest.raises(FileNotFoundError):
        Warehouse(spark, str(tmp_path / "mistyped")).read(NOTES)


def test_materialize_writes_to_checkpoint_dir(spark):
    paths = materialize(spark.range(3), "numbers").inputFiles()
    assert paths and all(
        spark.conf.get("spark.checkpoint.dir") in path for path in paths
    )


def test_short_lived_copies_deletes_only_files_created_in_its_scope(spark):
    retained_df = materialize(spark.range(3), "lasting")
    with short_lived_copies(spark):
        (temp_path,) = materialize(
            spark.range(3, numPartitions=1), "passing"
        ).inputFiles()
        assert files.exists(spark, temp_path)
    assert not files.exists(spark, temp_path)
    assert retained_df.count() == 3


def test_scratch_location_raises_on_cluster_without_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_location(SimpleNamespace(conf={}, sparkContext=context), "numbers")
