"""Tests for jump consistent hashing and shard writing."""

from collections import Counter

import numpy as np
import pytest

from balancete.llm import sharding
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    make_documents_df,
    with_conflicting_columns,
)
from tests.support import make_df, collect_sorted

KEYS = np.random.default_rng(0).integers(-(2**63), 2**63, 20_000)


def reference_jump_hash(key, num_shards):
    shard, next_shard = -1, 0
    while next_shard < num_shards:
        shard = next_shard
        key = (key * 2862933555777941757 + 1) % 2**64
        next_shard = int((shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard


@pytest.mark.parametrize("shards", [1, 8, 1000, 2**31 - 1])
def test_vectorized_jump_hash_matches_reference(shards):
    assert sharding.jump_hash(KEYS[:500], shards).tolist() == [
        reference_jump_hash(int(key), shards) for key in KEYS[:500]
    ]


def test_adding_shard_rebalances_evenly_and_only_moves_keys_to_new_shard():
    before = sharding.jump_hash(KEYS, 8)
    after = sharding.jump_hash(KEYS, 9)
    assert set(after[before != after]) == {8}
    assert np.bincount(after) / len(KEYS) == pytest.approx([1 / 9] * 9, abs=0.01)


def test_write_shards_preserves_all_rows_in_contiguous_slots(spark, tmp_path):
    rows = [
        (n, text, None, None)
        for n, text in enumerate([*EDGE_CASE_TEXTS, "long " * 200_000, *["same"] * 300])
    ]
    rows += [(None, "no id", None, None), (5, "twice", None, None)] * 2
    documents = with_conflicting_columns(
        make_df(spark, DOCUMENT_SCHEMA, rows), ["shard", "SLOT", "count"]
    )
    written_df = sharding.write_shards(documents, str(tmp_path / "shards"), 4)
    assert collect_sorted(written_df, "doc_id", "text", "count") == collect_sorted(
        documents, "doc_id", "text", "count"
    )
    assignments = collect_sorted(written_df, "shard", "slot")
    shard_sizes = Counter(shard for shard, _ in assignments)
    assert sorted(assignments) == [
        (shard, slot) for shard in range(4) for slot in range(shard_sizes[shard])
    ]
    columns = "doc_id", "text", "shard", "slot"
    assert collect_sorted(
        sharding.assign_slots(documents.repartition(5), 4), *columns
    ) == collect_sorted(written_df, *columns)


def test_null_ids_do_not_skew_slot_assignment(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    documents = session.range(3000).selectExpr(
        "if(id < 300, id, NULL) AS doc_id", "string(id) AS text"
    )
    assignments = (
        sharding.assign_slots(documents, 2)
        .selectExpr("shard", "slot", "spark_partition_id() AS task")
        .collect()
    )
    assert len({(row.shard, row.slot) for row in assignments}) == 3000
    assert max(Counter(row.task for row in assignments).values()) < 1000


def test_shard_assignment_depends_only_on_key(spark):
    documents = make_documents_df(spark, ["a", "b", None] * 40)
    assert (
        sharding.with_shard(documents, 50, key="text")
        .select("text", "shard")
        .distinct()
        .count()
        == 3
    )
    assert {
        row.new_shard for row in sharding.find_shard_moves(documents, 4, 6).collect()
    } == {4, 5}


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert sharding.write_shards(
        make_documents_df(spark, []), str(tmp_path / "shards"), 4
    ).isEmpty()
