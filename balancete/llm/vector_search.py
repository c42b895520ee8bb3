"""Approximate nearest neighbour search by Euclidean distance, using one HNSW graph per shard.

Vectors are hash-partitioned by id into shards of bounded size, so clusters and hot vectors do not cause skew. The index
is a table with one row per shard, storing each graph as flat arrays; it can be written as Parquet and searched later.
Queries are grouped into blocks, each block is searched against every shard, and the per-shard top results are merged.

Rows with a null id are dropped, as are vectors that are null, empty, all zero or have a null or non-finite component.
Only vectors of the same dimension are compared. Identical vectors share one graph node. Ties go to the smaller id.
Indexed vectors and queries are deduplicated by id, keeping the vector that sorts first. Other columns are ignored, and
an empty index or query set returns no rows.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr

from balancete.llm.batches import expand_ranges, map_batches, sizes_to_offsets
from balancete.llm.hnsw import HnswGraph
from balancete.llm.partitioning import get_shuffle_partitions
from balancete.operators.relational import top_n_per_key

_INDEX_FIELDS = (
    "shard bigint, dimensions int, links int, layer_sizes array<bigint>, neighbours array<int>, "
    "vectors array<double>, first_ids array<bigint>, ids array<bigint>"
)


def build_index(
    embeddings: DataFrame,
    shard_size: int = 8192,
    links: int = 16,
    beam_width: int = 64,
    seed: int = 0,
) -> DataFrame:
    """Build an index over ``vec_id`` and ``embedding``, with about ``shard_size`` vectors per shard.

    Each node gets ``links`` neighbours, selected from the ``beam_width`` nearest candidates found by a graph search.
    The ids of node ``n`` are ``ids[first_ids[n]:first_ids[n + 1]]``.
    """
    if links < 2:
        raise ValueError("a node needs at least two links")

    def build_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        for batch in batches:
            for shard, members in zip(batch["block"].to_pylist(), batch["members"]):
                ids, vectors = _unpack_block(members)
                rng = np.random.default_rng([seed, shard])
                unique_vectors, inverse_indices = np.unique(
                    vectors, axis=0, return_inverse=True
                )
                order = rng.permutation(len(unique_vectors))
                graph = HnswGraph.build(unique_vectors[order], links, beam_width, rng)
                nodes = np.argsort(order)[inverse_indices]
                graph_arrays = (
                    graph.layer_sizes.copy(),
                    graph.neighbours,
                    graph.vectors.ravel(),
                )
                id_lists = (
                    sizes_to_offsets(np.bincount(nodes)),
                    ids[np.argsort(nodes, kind="stable")],
                )
                yield [
                    [value]
                    for value in (
                        shard,
                        vectors.shape[1],
                        links,
                        *graph_arrays,
                        *id_lists,
                    )
                ]

    return map_batches(
        _group_into_blocks(embeddings, shard_size)[0], _INDEX_FIELDS, build_shards
    )


def search_index(
    index: DataFrame,
    queries: DataFrame,
    top_k: int = 10,
    beam_width: int = 128,
    exclude_self: bool = True,
    block_size: int = 8192,
) -> DataFrame:
    """Return the ``top_k`` matches per query as ``query_id``, ``rank``, ``vec_id`` and ``score`` (the exact distance).

    ``index`` should be materialized, since it is read twice. ``queries`` must have ``vec_id`` and ``embedding``.
    ``exclude_self`` drops the match with the query's own id. A larger ``beam_width`` improves recall but is slower.
    """
    blocks, block_count = _group_into_blocks(queries, block_size)
    shard_count = (index.agg(F.max("shard")).first()[0] or 0) + 1
    # Each (shard, block) pair is only a few megabytes but takes seconds to search, so aim for one pair per partition.
    join_keys = ["shard", "block", "dimensions"]
    n_partitions = min(4 * shard_count * block_count, get_shuffle_partitions(index))
    query_blocks = blocks.withColumn(
        "shard", explode(expr(f"sequence(0L, {shard_count - 1}L)"))
    )
    shards = index.withColumn(
        "block", explode(expr(f"sequence(0L, {block_count - 1}L)"))
    )
    pairs = shards.repartition(n_partitions, *join_keys).join(
        query_blocks.repartition(n_partitions, *join_keys).hint("merge"), join_keys
    )

    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        for batch in batches:
            for row in batch.to_struct_array():
                yield _search_shard(
                    row, top_k, max(beam_width, top_k + 1), exclude_self
                )

    candidates = map_batches(
        pairs, "query_id bigint, vec_id bigint, score double", search_batches
    )
    ranked = top_n_per_key(candidates, ["query_id"], ["score", "vec_id"], top_k, "rank")
    return ranked.select("query_id", "rank", "vec_id", "score")


def _group_into_blocks(embeddings: DataFrame, block_size: int) -> tuple[DataFrame, int]:
    """Group valid vectors into blocks of about ``block_size``.

    Return a DataFrame of ``block``, ``dimensions`` and ``members``, and the block count.
    """
    valid = embeddings.selectExpr("bigint(vec_id) AS vec_id", "embedding").filter(
        "vec_id IS NOT NULL"
    )
    valid = valid.filter(
        "forall(embedding, x -> abs(double(x)) < double('inf')) AND exists(embedding, x -> x != 0)"
    )
    block_count = max(1, -(-valid.count() // block_size))
    deduplicated = valid.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    assigned = deduplicated.selectExpr(
        "*",
        f"pmod(xxhash64(vec_id), {block_count}) AS block",
        "size(embedding) AS dimensions",
    )
    partitioned = assigned.repartitionById(
        min(block_count, get_shuffle_partitions(embeddings)), col("block").cast("int")
    )
    members = expr("collect_list(struct(vec_id, embedding)) AS members")
    return partitioned.groupBy("block", "dimensions").agg(members), block_count


def _unpack_block(members: pa.ListScalar) -> tuple[np.ndarray, np.ndarray]:
    """Return a block's ids in ascending order and the corresponding float64 vectors."""
    ids, embeddings = members.values.flatten()
    order = np.argsort(ids.to_numpy())
    return (
        ids.to_numpy()[order],
        embeddings.flatten().to_numpy().astype(np.float64).reshape(len(ids), -1)[order],
    )


def _search_shard(
    pair: pa.StructScalar, top_k: int, beam_width: int, exclude_self: bool
) -> list[np.ndarray]:
    """Search one (shard, query block) pair and return arrays of query ids, neighbour ids and distances."""
    layer_sizes, neighbours, vectors, id_offsets, ids = (
        pair[name].values.to_numpy()
        for name in ("layer_sizes", "neighbours", "vectors", "first_ids", "ids")
    )
    query_ids, queries = _unpack_block(pair["members"])
    graph = HnswGraph(
        vectors.reshape(-1, queries.shape[1]),
        pair["links"].as_py(),
        layer_sizes,
        neighbours,
    )
    nodes, distances = graph.search(queries, beam_width)

    # At most one id is a self-match, so top_k + 1 nodes and top_k + 1 ids per node are enough.
    rows, cols = np.nonzero((nodes >= 0) & (distances <= distances[:, [top_k]]))
    starts = id_offsets[nodes[rows, cols]]
    ends = id_offsets[nodes[rows, cols] + 1]
    positions, hits = expand_ranges(starts, np.minimum(ends, starts + top_k + 1))
    hit_query_ids = query_ids[rows[hits]]
    neighbour_ids = ids[positions]
    scores = np.sqrt(distances[rows, cols])[hits]
    order = np.lexsort((neighbour_ids, scores, hit_query_ids))
    if exclude_self:
        order = order[hit_query_ids[order] != neighbour_ids[order]]
    order = order[
        np.arange(len(order))
        - np.searchsorted(hit_query_ids[order], hit_query_ids[order])
        < top_k
    ]
    return [hit_query_ids[order], neighbour_ids[order], scores[order]]
