"""Test the generic operators against brute-force references on random data with skewed keys."""

import itertools
import math
import random
import statistics

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from balancete.operators import neighbours, relational
from balancete.operators.graph import find_connected_components
from balancete.operators.neighbours import find_nearest_neighbours
from balancete.operators.similarity import find_similar_sets
from balancete.operators.statistics import clip_outliers, exact_medians
from tests.support import assert_rows, reference_sigma_clip, make_df, collect_sorted


@pytest.fixture
def generator():
    return random.Random(11)


def test_new_ids_are_distinct_and_do_not_depend_on_partitioning(spark, monkeypatch):
    monkeypatch.setattr(relational, "ID_LANES", 16)
    keys_df = spark.range(500).selectExpr("nullif(id, 0) AS code")
    results = [
        collect_sorted(
            relational.with_new_ids(keys_df.repartition(n), ["code"], "id", 40)
        )
        for n in (1, 7)
    ]
    assert results[0] == results[1]
    ids = {new_id for _, new_id in results[0]}
    assert len(ids) == 500 and min(ids) > 40


def test_exclusive_running_sum_carries_across_blocks(spark, generator):
    rows = [
        (key, position, generator.randrange(9))
        for key in ("a", None)
        for position in generator.sample(range(99), 40)
    ]
    input_df = make_df(spark, "key string, position int, amount int", rows)
    totals_df = relational.with_exclusive_running_sum(
        input_df, ["key"], "position", expr("position div 7"), "amount", "before"
    )
    assert_rows(
        totals_df,
        [
            (
                *row,
                sum(
                    amount
                    for key, position, amount in rows
                    if key == row[0] and position < row[1]
                ),
            )
            for row in rows
        ],
    )


def test_connected_components_of_chains_hubs_and_random_edges(spark, generator):
    chain = generator.sample(range(300), 300)
    memberships = [
        (member, f"chain {edge}")
        for edge in range(299)
        for member in chain[edge : edge + 2]
    ]
    memberships += [(member, "hub") for member in range(300, 900)]
    memberships += [
        (generator.randrange(890, 1400), f"random {generator.randrange(400)}")
        for _ in range(600)
    ]

    components: list[set] = []
    for value in {value for _, value in memberships}:
        members = {
            member for member, member_value in memberships if member_value == value
        }
        components = [
            members.union(*(c for c in components if c & members)),
            *(c for c in components if not c & members),
        ]
    expected = [
        (member, min(component), len(component))
        for component in components
        if len(component) > 1
        for member in component
    ]
    assert_rows(
        find_connected_components(
            make_df(spark, "member bigint, value string", memberships),
            "member",
            ["value"],
        ),
        expected,
    )


@pytest.mark.parametrize("threshold", [0.5, 0.85])
def test_similar_sets_match_brute_force_jaccard(
    spark, generator, monkeypatch, threshold
):
    monkeypatch.setattr(relational, "ROWS_PER_SALT", 20)
    base_sets = [
        generator.sample(range(120), size) for size in (1, 3, 8, 17, 20, 40, 90)
    ]
    sets = {}
    for set_id in range(400):
        base_tokens = generator.choice(base_sets)
        sampled_tokens = generator.sample(
            base_tokens, max(1, len(base_tokens) - generator.randrange(3))
        )
        sets[set_id % 2, f"set {set_id:03}"] = {
            *sampled_tokens,
            *generator.sample(range(200), generator.randrange(4)),
        }
    expected = [
        (a[0], a[1], b[1], similarity)
        for a, b in itertools.combinations(sets, 2)
        if a[0] == b[0]
        and (similarity := len(sets[a] & sets[b]) / len(sets[a] | sets[b])) >= threshold
    ]
    input_df = make_df(
        spark,
        "scope int, name string, tokens array<int>",
        [(*key, list(tokens)) for key, tokens in sets.items()],
    )
    pairs_df = find_similar_sets(input_df, ["scope"], "name", "tokens", threshold)
    assert any(similarity == threshold for *_, similarity in expected)
    assert_rows(
        pairs_df.selectExpr(
            "scope",
            "least(name_a, name_b) AS a",
            "greatest(name_a, name_b) AS b",
            "similarity",
        ),
        expected,
    )


@pytest.mark.parametrize("size", [4, 700])
def test_nearest_neighbours_are_exact(spark, generator, size):
    def generate_point():
        spread = generator.choice([0, 0, 0.001, 0.05, 0.05, 2])
        return tuple(
            round(max(-1, min(1, generator.gauss(0.1, spread))), 4) for _ in range(3)
        )

    def euclidean_distance(a, b):
        return math.sqrt((a[0] - b[0]) ** 2 + (a[1] - b[1]) ** 2 + (a[2] - b[2]) ** 2)

    points = {point_id: generate_point() for point_id in range(size)}
    expected = []
    for point_id, point in points.items():
        nearest = sorted(
            (euclidean_distance(point, neighbour), neighbour_id)
            for neighbour_id, neighbour in points.items()
            if neighbour_id != point_id
        )[:5]
        expected += [
            (point_id, rank, neighbour_id, distance)
            for rank, (distance, neighbour_id) in enumerate(nearest, start=1)
        ]
    input_df = make_df(
        spark,
        "id bigint, x double, y double, w double",
        [(point_id, *point) for point_id, point in points.items()],
    )
    assert_rows(find_nearest_neighbours(input_df, "id", ["x", "y", "w"], 5), expected)


def test_skewed_coarse_cell_searched_by_outliers_is_salted(
    spark, generator, monkeypatch
):
    spreads = [1 if point_id % 100 == 0 else 0.001 for point_id in range(5000)]
    points = [
        (point_id, *(0.3 + spread * generator.uniform(-1, 0.7) for _ in range(2)))
        for point_id, spread in enumerate(spreads)
    ]
    input_df = make_df(spark, "id bigint, x double, y double", points)
    max_rows_per_key = []
    original_join = type(spark.range(0)).join

    def join_spy(df, other, on=None, how=None):
        if isinstance(on, list) and "_salt" in on:
            max_rows_per_key.extend(
                df.groupBy(join_keys).count().agg(F.max("count")).first()[0]
                for join_keys in (on[:-1], on)
            )
        return original_join(df, other, on, how)

    monkeypatch.setattr(type(input_df), "join", join_spy)
    salted_result = collect_sorted(
        find_nearest_neighbours(input_df, "id", ["x", "y"], 5)
    )
    assert (
        max_rows_per_key[0] > 4900
        and max_rows_per_key[1] < 1.2 * relational.ROWS_PER_SALT
    )
    monkeypatch.setattr(neighbours, "ROWS_PER_SALT", 10_000)
    assert (
        collect_sorted(find_nearest_neighbours(input_df, "id", ["x", "y"], 5))
        == salted_result
    )


def test_salted_left_join_matches_unsalted_join(spark):
    skewed_df = spark.range(3000).selectExpr("id", "nullif(least(id, 5), 0) AS key")
    lookup_df = make_df(
        spark,
        "key bigint, value string",
        [(5, "hot"), (5, "twice"), (None, "null"), (1, "rare")],
    )
    assert collect_sorted(
        relational.salted_left_join(skewed_df, lookup_df, ["key"], ["id"])
    ) == collect_sorted(relational.null_safe_join(skewed_df, lookup_df, ["key"]))


def test_exact_medians(spark, generator):
    groups = {
        size: [round(generator.gauss(0, 0.01), 3) for _ in range(size)]
        for size in (1, 2, 3, 4, 50, 501)
    }
    groups[0] = [-1e12, 0.0, 1e-9, 5e11]
    input_df = make_df(
        spark,
        "key int, x double",
        [(key, x) for key, values in groups.items() for x in [*values, None]],
    )
    assert_rows(
        exact_medians(input_df, ["key"], "x"),
        [
            (key, len(values), statistics.median(values))
            for key, values in groups.items()
        ],
    )


def test_sigma_clipping_iterates_until_convergence(spark, generator):
    groups = {
        "single": [4.0],
        "equal": [0.1] * 30,
        "exactly on the limit": [0.0] * 9 + [10.0],
        "equal but one": [0.1] * 30 + [0.7],
        "one by one": [generator.gauss(0, 1) for _ in range(60)]
        + [(-10.0) ** power for power in range(1, 8)],
        "heavy tails": [
            round(generator.gauss(0, 1) / generator.uniform(0.05, 1), 2)
            for _ in range(900)
        ],
    }
    input_df = make_df(
        spark,
        "key string, x double",
        [(name, x) for name, values in groups.items() for x in values],
    )
    assert_rows(
        clip_outliers(input_df, ["key"], "x"),
        [(name, *reference_sigma_clip(values)) for name, values in groups.items()],
    )
