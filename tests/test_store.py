"""Test merging filed values into the store."""

import math
from balancete.operators import store
from balancete.statements import ASSETS
from tests.support import (
    FACT_SCHEMA,
    NOON,
    parse_date,
    make_df,
    collect_sorted,
)

PERIOD_END = parse_date("2022-12-31")


def make_incoming_facts(spark, *labels):
    facts = [(1, ASSETS, None, PERIOD_END, label, 3.0, NOON) for label in labels]
    return make_df(spark, f"{FACT_SCHEMA}, landed_at timestamp_ntz", facts)


def test_detects_duplicate_ids_and_dangling_foreign_keys(spark):
    reports_df = make_df(spark, "id_relatorio bigint", [(1,), (2,), (2,)])
    lines_df = make_df(
        spark, "id_dado bigint, id_relatorio bigint", [(10, 1), (10, 1), (11, 3)]
    )
    assert collect_sorted(store.find_invalid_ids(reports_df, lines_df), "id") == [
        (10,),
        (2,),
        (3,),
    ]
