"""Test SimHash fingerprints and connected components against brute-force references."""

import contextlib
import io
import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash
from pyspark.sql.functions import col, sha2

from balancete.llm import simhash
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    generate_text,
    split_words,
    make_documents_df,
    with_conflicting_columns,
)
from tests.support import make_df, collect_sorted


def plain_fingerprint(text):
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = [
        words[start : start + 4]
        for start in range(max(len(words) - 3, 1 if words else 0))
    ]
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_connected_components(nodes, edges):
    component_ids = {node: node for node in nodes}
    while unmerged_edges := [
        (a, b) for a, b in edges if component_ids[a] != component_ids[b]
    ]:
        for a, b in unmerged_edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    return component_ids


def is_within_hamming_radius(a, b, radius=4):
    return ((a ^ b) % 2**64).bit_count() <= radius


def test_components_match_brute_force(spark):
    rng = random.Random(8)
    texts = [*EDGE_CASE_TEXTS, "ONE", "a b c", generate_text(random.Random(0), 70_000)]
    for _ in range(6):
        words = generate_text(rng, 300).split()
        for _ in range(12):
            words[rng.randrange(300)] = "edit"
            texts += [" ".join(words)] * rng.choice([1, 1, 3])
    rng.shuffle(texts)
    fingerprints = dict(enumerate(map(plain_fingerprint, texts)))
    component_ids = reference_connected_components(
        fingerprints,
        [
            (a, b)
            for a, b in combinations(fingerprints, 2)
            if is_within_hamming_radius(fingerprints[a], fingerprints[b])
        ],
    )
    assert any(
        not is_within_hamming_radius(fingerprints[node], fingerprints[root])
        for node, root in component_ids.items()
    )

    actual = simhash.find_near_duplicates(
        with_conflicting_columns(
            make_documents_df(spark, texts), ["fingerprint", "root"]
        )
    ).collect()
    assert sorted(
        (row.doc_id, row.fingerprint % 2**64, row.component_id) for row in actual
    ) == [(node, fingerprints[node], component_ids[node]) for node in fingerprints]


@pytest.mark.parametrize(
    "radius, tile_size, group_size",
    [(4, 20, 10_000), (4, 8, 30), (0, 20, 30), (7, 1000, 10)],
)
def test_spanning_edges_preserve_connectivity_across_tiles_and_groups(
    spark, radius, tile_size, group_size
):
    rng = random.Random(9)
    fingerprints = {0, 15, 2**64 - 1, 2**64 - 16}
    for _ in range(100):
        value = rng.getrandbits(64)
        for _ in range(6):
            fingerprints.add(value)
            value ^= sum(
                1 << bit
                for bit in rng.sample(range(64), rng.choice([radius, radius + 1]))
            )
    signed_fingerprints = [value - (value >> 63 << 64) for value in fingerprints]
    fingerprints_df = make_df(
        spark, "fingerprint bigint", [(value,) for value in signed_fingerprints]
    )
    edges = collect_sorted(
        simhash.build_spanning_edges(fingerprints_df, radius, tile_size, group_size)
    )
    reference_edges = [
        pair
        for pair in combinations(signed_fingerprints, 2)
        if is_within_hamming_radius(*pair, radius)
    ]
    assert reference_connected_components(
        signed_fingerprints, edges
    ) == reference_connected_components(signed_fingerprints, reference_edges)


@pytest.mark.parametrize(
    "groups, masks", [(100, 5), (1_000_000, 15), (100_000_000, 35)]
)
def test_at_least_one_mask_excludes_any_four_flipped_bits(groups, masks):
    rng = random.Random(10)
    group_masks = simhash.build_group_masks(groups, 4)
    bit_flips = (sum(1 << bit for bit in rng.sample(range(64), 4)) for _ in range(3000))
    assert len(group_masks) == masks and all(
        any(not mask & flipped for mask in group_masks) for flipped in bit_flips
    )


def test_dense_near_duplicate_cluster_yields_spanning_tree():
    fingerprints = np.array([1 << a | 1 << b for a, b in combinations(range(63), 2)])
    high, low = simhash.link_tiles(fingerprints, fingerprints, 4)
    assert len(high) == len(fingerprints) - 1 and set(low) == {3}


def test_deduplication_keeps_one_row_per_component(spark):
    a, b, c, d = (generate_text(random.Random(seed), 50) for seed in range(4))
    rows = [
        (3, a),
        (2, a),
        (2, a),
        (None, a),
        (None, b),
        (None, b),
        (2, c),
        (7, None),
        (6, ""),
        (3, d),
    ]
    documents_df = with_conflicting_columns(
        make_df(spark, DOCUMENT_SCHEMA, [(*row, None, None) for row in rows]),
        ["component_id", "root"],
    )
    deduplicated_df = simhash.drop_near_duplicates(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    assert collect_sorted(deduplicated_df, "doc_id", "text") == sorted(
        [(2, a), (None, b), (2, c), (6, ""), (3, d)], key=repr
    )


def test_deduplication_shuffles_texts_once_and_splits_skewed_partitions(
    spark, tmp_path
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    skewed_df = session.range(0, 40_000, 1, 8).selectExpr(
        "least(id, 300) AS doc_id", "id AS arrival"
    )
    skewed_df.withColumn("text", sha2(col("doc_id").cast("string"), 256)).write.parquet(
        str(tmp_path / "documents")
    )

    deduplicated_df = simhash.drop_near_duplicates(
        session.read.parquet(str(tmp_path / "documents"))
    )
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == list(range(301))
    with contextlib.redirect_stdout(io.StringIO()) as explain_output:
        deduplicated_df.explain()
    plan = explain_output.getvalue().partition("== Initial Plan ==")[0]
    assert "skew=true" in plan
    assert len(re.findall(r"- Exchange hashpartitioning\(.*xxhash64\(text", plan)) == 1


def test_empty_input_returns_no_rows(spark):
    assert simhash.drop_near_duplicates(make_documents_df(spark, [])).isEmpty()
