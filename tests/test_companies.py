"""Test listing snapshots, the catalogue and the company table. All companies are synthetic."""

import json

import pytest

from balancete.jobs.catalogue import (
    catalogue_csv_scan,
    catalogue_refresh,
    catalogue_snapshot,
)
from balancete.plans.companies import listing_completeness
from balancete.sources import tables
from balancete.sources.exchange import read_csv, write_csv
from balancete.sources.warehouse import Warehouse
from tests.documents import (
    detail_url,
    make_listing_snapshot,
    make_payload,
    make_response,
)
from tests.support import NOON, assert_rows, collect_sorted, write_source


def make_listing_page(snapshot_id, page_number, codes, total=None, status=200):
    body = {
        "page": {"totalPages": total},
        "results": codes and [{"codeCVM": code} for code in codes],
    }
    return snapshot_id, page_number, status, NOON, json.dumps(body)


def test_only_complete_snapshots_are_published(spark, tmp_path):
    pages = [
        make_listing_page(1, 1, ["7", "x"], total=3),
        make_listing_page(1, 2, []),
        make_listing_page(1, 3, [8, "7"]),
        make_listing_page(1, 4, ["surplus"]),
        make_listing_page(1, 0, ["surplus"]),
        make_listing_page(2, 1, ["1"], total=4),
        make_listing_page(2, 3, ["2"], status=500),
        make_listing_page(2, 4, ["3"]),
        make_listing_page(3, 1, ["1"], total="1"),
        make_listing_page(3, 2, ["2"]),
        make_listing_page(4, 1, None, total=1),
        make_listing_page(5, 2, ["1"], total=2),
        make_listing_page(6, 1, [], total=0),
        make_listing_page(7, 1, ["1"], total=2_000_000_000),
    ]
    source_dir = write_source(tmp_path / "source", {tables.LISTING_PAGES: pages * 2})
    output_dir = str(tmp_path / "output")
    assert_rows(
        listing_completeness(spark, source_dir),
        [
            (1, 3, 3, 4, None, True),
            (2, 4, 2, 2, 2, False),
            *[(snapshot_id, None, 0, 0, 1, False) for snapshot_id in (3, 4, 5)],
            (6, 0, 1, 0, None, True),
            (7, 2_000_000_000, 1, 1, 2, False),
        ],
    )
    published_df = catalogue_snapshot(spark, source_dir, output_dir).select(
        "snapshot_id", "entry_pos", "code_cvm"
    )
    assert_rows(published_df, [(1, 1, 7), (1, 2, None), (1, 3, 8), (1, 4, 7)])
    incomplete_df = Warehouse(spark, source_dir, output_dir).read(
        tables.INCOMPLETE_SNAPSHOTS
    )
    assert collect_sorted(incomplete_df, "snapshot_id") == [
        (2,),
        (3,),
        (4,),
        (5,),
        (7,),
    ]


def test_refresh_upserts_entries_and_appends_new_keys_in_listing_order(spark, tmp_path):
    new_entries = [(code, f"NEW{code % 10}", "Twin") for code in range(120, 100, -1)]
    listing_entries = [
        (7, "OLD", "Renamed"),
        *new_entries,
        (7, "SECOND", "Second"),
        ("x", "BAD", "Bad"),
        *new_entries,
    ]
    rows_by_table = {
        tables.CATALOGUE: [
            (position, "OLD", code, None, None)
            for position, code in enumerate((7, 9, 7))
        ],
        tables.LISTING_PAGES: [
            make_listing_snapshot(1, listing_entries),
            make_listing_page(2, 1, ["9", "10"], total=2),
        ],
    }
    source_dir = write_source(tmp_path / "source", rows_by_table)
    output_dir = str(tmp_path / "output")
    first_run, second_run = (
        catalogue_refresh(spark, source_dir, output_dir)
        .orderBy("listing_pos")
        .collect()
        for _ in range(2)
    )
    expected_existing = [(7, "OLD", "Renamed"), (9, "OLD", None), (7, "OLD", None)]
    assert [
        (row.code_cvm, row.issuing_company, row.trading_name) for row in first_run
    ] == [*expected_existing, *listing_entries[1:22]]
    assert second_run == first_run


def test_failed_export_preserves_previous_export(spark, tmp_path):
    write_csv(spark.range(2), str(tmp_path))
    with pytest.raises(Exception, match="lost"):
        write_csv(
            spark.range(4).selectExpr("if(id < 3, id, raise_error('lost')) AS id"),
            str(tmp_path),
        )
    assert collect_sorted(read_csv(spark, str(tmp_path))) == [("0",), ("1",)]


def test_csv_export_round_trips_special_characters_and_overwrites_on_rerun(
    spark, tmp_path
):
    names = [
        "a,b",
        '"a" b',
        '"',
        '""',
        "a\\",
        '\\"',
        "a\nb",
        "a\r\nb",
        "a\rb",
        "\n",
        " a ",
        " ",
        "#a",
        "null",
        "Ação",
        None,
        "",
    ]
    rows = [
        (position, name, position, name, name) for position, name in enumerate(names)
    ]
    source_dir = write_source(tmp_path / "source", {tables.CATALOGUE: rows})
    for _ in range(2):
        round_trip_df = catalogue_csv_scan(spark, source_dir, str(tmp_path / "output"))
        assert_rows(
            round_trip_df,
            [[None if value == "" else value for value in row] for row in rows],
        )


def test_read_csv_maps_columns_by_header_and_keeps_extra_columns(spark, tmp_path):
    (tmp_path / "catalogue.csv").write_text(
        "status,segmento,code_cvm,trading_name,issuing_company,listing_pos\nA,S,7,N,I,1\n"
    )
    catalogue_df = read_csv(spark, str(tmp_path / "catalogue.csv"), tables.CATALOGUE)
    assert collect_sorted(catalogue_df, *tables.CATALOGUE.columns, "status") == [
        (1, "I", 7, "N", "S", "A")
    ]
