"""Near-duplicate detection using SimHash, with exact, tiled comparison of fingerprints.

Fingerprints are deduplicated first, so exact duplicates add no comparisons. The distinct fingerprints are partitioned
into tiles, each with a single population count (popcount). The Hamming distance between two fingerprints is at least
the difference in their popcounts, so tile pairs whose popcounts differ by more than the radius are skipped. The
remaining pairs are compared exhaustively using XOR and popcount. Each pair emits only a spanning forest of its edges,
however many near-duplicates it contains.

That comparison is quadratic, so large inputs are first hashed into candidate groups of bounded size. This is repeated
with different bit masks so that any two fingerprints within the radius share at least one group. No match is missed.

A text that is null or has no words gets fingerprint 0 and is matched normally. Texts are never truncated. Duplicate
rows and rows with a null ``doc_id`` are included, and a component with only null ids has a null ``component_id``.
Empty input produces no rows.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import combinations, count, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    lit,
    pmod,
    xxhash64,
)

from balancete.llm.batches import map_batches, with_computed_columns
from balancete.llm.columns import unique_column_name, text_or_empty
from balancete.llm.partitioning import (
    join_lookup_salted,
    join_lookup_adaptive,
    get_shuffle_partitions,
)
from balancete.operators.graph import contract_to_stars
from balancete.operators.relational import earliest_per_key
from balancete.sources.scratch import materialize

TILE_SIZE = 8192
GROUP_SIZE = 65_536

_FINGERPRINT_BITS = 64
_SHINGLE_BATCH_SIZE = 65_535
# Sized so that a batch of eight-byte XOR results fits in a core's cache.
_COMPARISON_BATCH_SIZE = 1 << 16


def fingerprint(text: bytes, shingle_words: int, seed: int) -> int:
    """Return the SimHash of a UTF-8 text: the bits set in more than half of its shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and only A to Z are lowercased. A text shorter than a shingle is one shingle.
    """
    words = text.lower().split()
    shifted_words = [
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    ]
    hashes = map(xxhash.xxh64_digest, map(b" ".join, zip(*shifted_words)), repeat(seed))
    bit_counts = np.zeros(_FINGERPRINT_BITS, np.int64)
    num_shingles = 0
    while digests := b"".join(islice(hashes, _SHINGLE_BATCH_SIZE)):
        bits = np.unpackbits(np.frombuffer(digests, np.uint8)).reshape(
            -1, _FINGERPRINT_BITS
        )
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
        num_shingles += len(bits)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), "big", signed=True
    )


def with_fingerprint(
    documents: DataFrame, shingle_words: int = 4, seed: int = 42
) -> DataFrame:
    """Add a ``fingerprint`` column with each text's SimHash as a signed 64-bit integer."""
    if shingle_words < 1:
        raise ValueError("a shingle must have at least one word")

    def compute_fingerprints(texts: pa.Array) -> Sequence:
        return [[fingerprint(text, shingle_words, seed) for text in texts.to_pylist()]]

    return with_computed_columns(
        documents,
        text_or_empty().cast("binary"),
        "fingerprint bigint",
        compute_fingerprints,
    )


def find_near_duplicates(
    documents: DataFrame, shingle_words: int = 4, radius: int = 4, seed: int = 42
) -> DataFrame:
    """Return one row per document with ``doc_id``, ``text_hash``, ``fingerprint``, ``root`` and ``component_id``.

    Two fingerprints are connected if their Hamming distance is at most ``radius``. ``root`` is the minimum fingerprint
    in the connected component and ``component_id`` is its minimum id. ``text_hash`` distinguishes rows that share an id.
    """
    doc_hashes = _materialize_fingerprints(documents, shingle_words, seed)
    with_roots = join_lookup_salted(
        doc_hashes, _find_component_roots(doc_hashes, radius), ["fingerprint"], "doc_id"
    )
    with_roots = materialize(
        with_roots.withColumn("root", coalesce("root", "fingerprint")), "components"
    )
    return join_lookup_salted(
        with_roots,
        with_roots.groupBy("root").agg(F.min("doc_id").alias("component_id")),
        ["root"],
        "doc_id",
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 4, radius: int = 4, seed: int = 42
) -> DataFrame:
    """Keep exactly one row per connected component, choosing one with the minimum id.

    Representatives are selected using only ids and hashes. The texts are shuffled once to join with them, and only
    representatives that occur more than once go through a further deduplication step.
    """
    doc_hashes = _materialize_fingerprints(documents, shingle_words, seed)
    rep_col = unique_column_name(documents, "first")
    representatives = materialize(
        _select_representatives(doc_hashes, _find_component_roots(doc_hashes, radius)),
        "firsts",
    ).toDF(rep_col)
    rep = col(rep_col)
    matched = documents.join(
        representatives,
        [col("doc_id").eqNullSafe(rep.doc_id), xxhash64("text") == rep.text_hash],
    )
    deduplicated = earliest_per_key(
        matched.filter(rep.is_repeated), [rep_col], [rep_col]
    )
    return matched.filter(~rep.is_repeated).union(deduplicated).drop(rep_col)


def _materialize_fingerprints(
    documents: DataFrame, shingle_words: int, seed: int
) -> DataFrame:
    fingerprinted = with_fingerprint(
        documents.select("doc_id", "text"), shingle_words, seed
    )
    return materialize(
        fingerprinted.select(
            "doc_id", xxhash64("text").alias("text_hash"), "fingerprint"
        ),
        "simhashes",
    )


def _find_component_roots(doc_hashes: DataFrame, radius: int) -> DataFrame:
    """Map each non-root fingerprint to its ``root``, the minimum fingerprint in its connected component."""
    return contract_to_stars(build_spanning_edges(doc_hashes, radius)).selectExpr(
        "high AS fingerprint", "low AS root"
    )


def _select_representatives(doc_hashes: DataFrame, roots: DataFrame) -> DataFrame:
    """Return each component's representative as the struct column ``first``.

    Rows are reduced to one per fingerprint before the join to avoid hot keys.
    """
    distinct_docs = doc_hashes.groupBy("fingerprint", "doc_id", "text_hash").agg(
        expr("count(*) > 1 AS is_repeated")
    )
    representative = expr(
        "min(struct(doc_id IS NULL AS lacks_id, doc_id, text_hash, is_repeated)) AS first"
    )
    with_roots = (
        distinct_docs.groupBy("fingerprint")
        .agg(representative)
        .join(roots, "fingerprint", "left")
    )
    return (
        with_roots.groupBy(coalesce("root", "fingerprint"))
        .agg(F.min("first").alias("first"))
        .select("first")
    )


def build_spanning_edges(
    doc_hashes: DataFrame,
    radius: int,
    tile_size: int = TILE_SIZE,
    group_size: int = GROUP_SIZE,
) -> DataFrame:
    """Return ``high`` to ``low`` edges with the same connected components as the full fingerprint similarity graph."""
    if not 0 <= radius < _FINGERPRINT_BITS:
        raise ValueError(f"the radius must be between 0 and {_FINGERPRINT_BITS - 1}")
    fingerprints = materialize(
        doc_hashes.select("fingerprint").distinct(), "fingerprints"
    )
    candidates = _with_candidate_groups(fingerprints, radius, group_size).withColumn(
        "ones", bit_count("fingerprint")
    )
    tile_counts = candidates.groupBy("group", "ones").agg(
        ceil(F.count("*") / tile_size).alias("shares")
    )
    tile_counts = materialize(tile_counts, "tile-counts")
    with_counts = join_lookup_adaptive(
        candidates, tile_counts, ["group", "ones"], "fingerprint"
    )
    tile_keys = ["group", "ones", "share"]
    tiles = with_counts.withColumn(
        "share", pmod(xxhash64("fingerprint"), "shares")
    ).groupBy(*tile_keys)
    tiles = materialize(
        tiles.agg(collect_list("fingerprint").alias("fingerprints")), "tiles"
    )

    # Pair each tile with itself, later tiles of the same popcount, and all tiles of the next ``radius`` popcounts.
    probes = tiles.selectExpr(
        "group",
        "ones AS home_ones",
        "share AS home_share",
        "fingerprints AS visitors",
        f"explode(sequence(ones, ones + {radius})) AS ones",
    ).join(tile_counts, ["group", "ones"])
    probes = probes.withColumn(
        "share",
        expr("explode(sequence(if(ones = home_ones, home_share, 0), shares - 1))"),
    )
    # These rows are small but expensive to process, so their partitions must not be coalesced by size.
    pairs = probes.repartition(get_shuffle_partitions(doc_hashes), *tile_keys).join(
        tiles.hint("shuffle_hash"), tile_keys
    )

    def compare_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        for batch in batches:
            for left, right in zip(batch["visitors"], batch["fingerprints"]):
                yield link_tiles(
                    left.values.to_numpy(), right.values.to_numpy(), radius
                )

    return map_batches(
        pairs.select("visitors", "fingerprints"),
        "high bigint, low bigint",
        compare_tiles,
    )


def link_tiles(
    left: np.ndarray, right: np.ndarray, radius: int
) -> tuple[np.ndarray, np.ndarray]:
    """Compare two tiles and return each non-root fingerprint with the minimum fingerprint in its component."""
    nodes, node_ids = np.unique(np.concatenate([left, right]), return_inverse=True)
    roots = np.arange(len(nodes))
    rows = left.view(np.uint64)
    columns = right.view(np.uint64)
    step = max(1, _COMPARISON_BATCH_SIZE // len(columns))
    for start in range(0, len(rows), step):
        distances = np.bitwise_count(rows[start : start + step, None] ^ columns)
        if distances.min() <= radius:
            row_idx, col_idx = np.divmod(
                np.flatnonzero(distances <= radius), len(columns)
            )
            roots = _merge_components(
                roots, node_ids[start + row_idx], node_ids[len(rows) + col_idx]
            )
    is_non_root = roots != np.arange(len(nodes))
    return nodes[is_non_root], nodes[roots[is_non_root]]


def _merge_components(
    roots: np.ndarray, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Union the components joined by the given edges and return the minimum node of each node's component."""
    while (unmerged := roots[src] != roots[dst]).any():
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots


def _with_candidate_groups(
    fingerprints: DataFrame, radius: int, group_size: int
) -> DataFrame:
    """Expand distinct fingerprints to one row per candidate ``group``. Small inputs use a single group."""
    num_groups = -(-fingerprints.count() // group_size)
    masks = build_group_masks(num_groups, radius)
    if len(masks) >= num_groups:
        return fingerprints.withColumn("group", lit(0))
    apply_mask = col("fingerprint").bitwiseAND
    group_ids = [
        pmod(xxhash64(lit(mask_idx), apply_mask(mask)), lit(num_groups))
        + mask_idx * num_groups
        for mask_idx, mask in enumerate(masks)
    ]
    return fingerprints.withColumn("group", explode(array(*group_ids)))


def build_group_masks(num_groups: int, radius: int) -> list[int]:
    """Return signed bit masks such that any two fingerprints within ``radius`` match under at least one mask.

    The bits are split into ``radius + n`` blocks, and each combination of ``n`` blocks forms a mask. ``n`` is chosen
    to make the masks wide enough to distinguish ``num_groups`` groups.
    """

    def should_stop(n: int) -> bool:
        return (
            2 ** (n * (_FINGERPRINT_BITS // (radius + n))) >= num_groups
            or n > radius
            or radius + n == _FINGERPRINT_BITS
        )

    n = next(filter(should_stop, count(1)))
    blocks = [
        sum(1 << bit for bit in range(start, _FINGERPRINT_BITS, radius + n))
        for start in range(radius + n)
    ]
    return (
        np.array([sum(subset) for subset in combinations(blocks, n)], np.uint64)
        .view(np.int64)
        .tolist()
    )
