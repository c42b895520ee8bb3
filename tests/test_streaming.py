"""Test streaming queries with late and duplicate rows, restarting after each input file."""

import itertools
import os
from datetime import datetime, timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from balancete.metrics import REVENUE
from balancete.plans.inputs import read_stored_lines
from balancete.sources import tables
from balancete.sources.warehouse import Warehouse
from balancete.statements import ASSETS, CASH_FLOW, INCOME, LIABILITIES
from balancete.streaming import crawl, filed_values, increments, payloads
from balancete.streaming.increments import read_table_stream, read_landing_stream, start
from tests.documents import (
    filing_page,
    filing_url,
    index_url,
    make_payload,
    make_response,
    statement_page,
)
from tests.support import (
    NOON,
    assert_rows,
    parse_date,
    make_filed_value,
    make_df,
    collect_sorted,
    make_store_rows,
    write_rows,
    write_source,
)


@pytest.fixture
def warehouse(spark, tmp_path):
    period_end = parse_date("2022-12-31")
    facts = [
        (company, INCOME, parse_date("2022-01-01"), period_end, REVENUE.labels[0], 10.0)
        for company in (1, 2, 3)
    ]
    facts += [
        (company, ASSETS, None, period_end, "Ativo Total", 100.0)
        for company in (1, 2, 3)
    ]
    return Warehouse(
        spark,
        write_source(tmp_path / "source", make_store_rows(facts)),
        str(tmp_path / "output"),
    )


@pytest.fixture
def land(spark, warehouse, tmp_path):
    """Return a function that writes rows to a new landing file and runs the stream to completion."""
    file_ids = itertools.count()

    def write_and_process(start_stream, table, *rows):
        write_rows(tmp_path / "landing" / f"{next(file_ids)}.parquet", table, rows)
        start_stream(
            warehouse, read_landing_stream(spark, str(tmp_path / "landing"), table)
        ).awaitTermination()

    return write_and_process


def test_indicators_use_latest_filing_and_recover_from_failure_between_writes(
    warehouse, land, monkeypatch
):
    def ingest_and_get_assets(*rows):
        land(filed_values.start_ingest_refresh, tables.FILED_FACTS, *rows)
        return collect_sorted(
            warehouse.read(tables.LIVE_INDICATORS), "id_empresa", "ativo_total"
        )

    def simulate_executor_loss(*_):
        raise RuntimeError("lost")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="lost"
    ):
        patch.setattr(filed_values, "refresh_indicators", simulate_executor_loss)
        ingest_and_get_assets(make_filed_value(1, 110, filing_date="2023-12-31"))
    assert ingest_and_get_assets(
        make_filed_value(2, 105, batch=2), make_filed_value(3, 200, company=2)
    ) == [(1, 110), (2, 200)]
    assert ingest_and_get_assets(make_filed_value(4, None, batch=2, company=2)) == [
        (1, 110)
    ]


def _make_index_response(number):
    return index_url(1, number), 1, 200, NOON + timedelta(hours=number), None


@pytest.mark.parametrize(
    "start_stream, table, state, make_row",
    [
        (
            crawl.start_fetch_health,
            tables.API_RESPONSES,
            tables.FETCH_ATTEMPTS,
            _make_index_response,
        ),
        (
            crawl.start_page_extraction,
            tables.FILING_RESPONSES,
            tables.LIVE_PAGES,
            lambda n: filing_page(str(n), []),
        ),
        *[
            (
                start_stream,
                tables.FILED_FACTS,
                state,
                lambda number: make_filed_value(number, 1, company=number),
            )
            for start_stream, state in (
                (filed_values.start_filing_completeness, tables.STATEMENT_ARRIVALS),
                (filed_values.start_ingest_refresh, tables.LIVE_FACTS),
            )
        ],
    ],
)
def test_micro_batch_reads_only_affected_state_buckets(
    warehouse, land, monkeypatch, start_stream, table, state, make_row
):
    land(start_stream, table, *map(make_row, range(40)))
    assert (
        len({Path(file).parent.name for file in warehouse.read(state).inputFiles()}) > 4
    )
    scanned_buckets = set()
    original_read = warehouse.read

    def read_spy(requested_table, within=None):
        df = original_read(requested_table, within)
        scanned_buckets.update(
            Path(file).parent.name
            for file in df.inputFiles()
            if f"/{state.name}/" in file
        )
        return df

    monkeypatch.setattr(warehouse, "read", read_spy)
    land(start_stream, table, make_row(7))
    assert len(scanned_buckets) == 1


def test_restatement_alert_is_raised_and_retracted(warehouse, land):
    def ingest_and_get_alerts(*rows):
        land(filed_values.start_restatement_alerts, tables.FILED_FACTS, *rows)
        return collect_sorted(
            warehouse.read(tables.RESTATEMENT_ALERTS), "first_valor", "latest_valor"
        )

    assert (
        ingest_and_get_alerts(
            make_filed_value(1, 102, "2023-06-30"),
            make_filed_value(2, None, "2025-12-31"),
        )
        == []
    )
    assert ingest_and_get_alerts(make_filed_value(3, 100, "2023-03-31")) == [(100, 102)]
    assert (
        ingest_and_get_alerts(
            make_filed_value(4, 101, "2023-09-30"),
            make_filed_value(1, 102, "2023-06-30"),
        )
        == []
    )


def test_filing_completeness_is_tracked_across_batches(warehouse, land):
    def ingest_and_get_status(*rows):
        land(filed_values.start_filing_completeness, tables.FILED_FACTS, *rows)
        return warehouse.read(tables.FILING_STATUS).drop("id_empresa", "filing_date")

    first_landed_at = datetime(2023, 1, 5, 8)
    completed_at = datetime(2023, 1, 10, 23)
    initial_rows = [
        make_filed_value(n, None, title=title, landed_at=first_landed_at)
        for n, title in enumerate((ASSETS, LIABILITIES, INCOME))
    ]
    assert_rows(
        ingest_and_get_status(*initial_rows), [(1, 3, first_landed_at, None, None)]
    )
    new_rows = [
        make_filed_value(4, 1, batch=2, title=CASH_FLOW, landed_at=completed_at),
        make_filed_value(5, 1, batch=3),
    ]
    assert_rows(
        ingest_and_get_status(*initial_rows, *new_rows),
        [(3, 4, first_landed_at, completed_at, 10)],
    )


def test_late_payload_does_not_overwrite_newer_values_and_rejects_are_deduplicated(
    warehouse, land
):
    newer = (1, NOON, make_payload(1, {ASSETS: {"31/12/2022": {"Total": None}}}))
    older = (
        2,
        NOON - timedelta(days=1),
        make_payload(1, {ASSETS: {"31/12/2022": {"Total": 1, "Caixa": 2}}}),
    )
    rejected = (3, NOON, None)
    land(payloads.start_payload_ingest, tables.PAYLOADS, newer, rejected)
    land(payloads.start_payload_ingest, tables.PAYLOADS, older, rejected)
    facts_df = warehouse.read(tables.LIVE_PAYLOAD_FACTS)
    assert collect_sorted(facts_df, "descricao", "valor", "payload_id") == [
        ("Caixa", 2, 2),
        ("Total", None, 1),
    ]
    assert {("Caixa", 2), ("Total", None)} <= set(
        collect_sorted(read_stored_lines(warehouse), "descricao", "valor")
    )
    assert collect_sorted(warehouse.read(tables.REJECTED_PAYLOADS), "payload_id") == [
        (3,)
    ]


def test_pages_join_across_batches_and_lowest_attempt_takes_precedence_even_if_late(
    warehouse, land
):
    def ingest_and_get_facts(*rows):
        land(crawl.start_page_extraction, tables.FILING_RESPONSES, *rows)
        return collect_sorted(warehouse.read(tables.LIVE_STATEMENT_FACTS), "descricao")

    def make_statement(document, labels, attempt):
        return statement_page(
            document,
            ASSETS,
            [["Descrição", "31/12/2022"], *[[label, "1"] for label in labels]],
            attempt,
        )

    assert (
        ingest_and_get_facts(
            make_statement("a", ["a1", "a2"], 2),
            filing_page("b", [ASSETS], 2),
            make_response(filing_url("a"), "", 2),
        )
        == []
    )
    assert collect_sorted(warehouse.read(tables.UNREADABLE_PAGES)) == [
        (filing_url("a"), "empty")
    ]
    assert ingest_and_get_facts(
        filing_page("a", [ASSETS]), make_statement("b", ["b1"], 1)
    ) == [("a1",), ("a2",), ("b1",)]
    assert ingest_and_get_facts(
        make_statement("a", ["first"], 1),
        filing_page("a", [], 3),
        make_response(filing_url("b"), "Erro"),
    ) == [("first",)]
    assert collect_sorted(warehouse.read(tables.UNREADABLE_PAGES)) == [
        (filing_url("b"), "no_links")
    ]


def test_responses_are_deduplicated_and_grouped_by_hour_regardless_of_time_zone(
    spark, warehouse, land
):
    # This hour does not exist in America/Sao_Paulo because daylight saving time started that night.
    hour = datetime(2018, 11, 4, 0)
    url = index_url(1, 2018)
    throttled = (url, 1, 429, hour + timedelta(minutes=5), None)
    successful = (url, 2, 200, hour + timedelta(minutes=59), b"{}")
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    try:
        land(
            crawl.start_fetch_health,
            tables.API_RESPONSES,
            successful,
            successful,
            ("other", 1, None, NOON, None),
        )
        land(crawl.start_fetch_health, tables.API_RESPONSES, throttled, successful)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert_rows(
        warehouse.read(tables.FETCH_HEALTH),
        [("index", hour, 2, 1, 1, 0, 1, 2), ("other", NOON, 1, 0, 0, 1, 0, 0)],
    )


@pytest.mark.parametrize("n_files", [1, 2, 6])
def test_source_files_are_processed_exactly_once_even_if_added_between_runs(
    spark, tmp_path, monkeypatch, n_files
):
    monkeypatch.setattr(increments, "BYTES_PER_TASK", 1)
    warehouse = Warehouse(spark, str(tmp_path))
    batches = []
    for parts in (range(n_files), [n_files], []):
        for part in parts:
            write_rows(
                tmp_path / "payloads.parquet" / f"{part}.parquet",
                tables.PAYLOADS,
                [(part, NOON, None)],
            )
        stream = read_table_stream(warehouse, tables.PAYLOADS)
        start(
            warehouse,
            "ids",
            stream,
            lambda batch_df: batches.append(collect_sorted(batch_df, "payload_id")),
        ).awaitTermination()
    assert sorted(batches) == [[(part,)] for part in range(n_files + 1)]


def test_stream_preserves_partition_columns_and_discovers_new_partitions(
    spark, tmp_path
):
    source = tmp_path / "body=not a partition"
    batches = []
    input_batches = [
        [(1, NOON, "a/b+c 100%=ç"), (2, NOON, None)],
        [(3, NOON + timedelta(days=1), "d")],
    ]
    warehouse = Warehouse(spark, str(source))
    for rows in input_batches:
        writer = (
            make_df(spark, tables.PAYLOADS.schema, rows)
            .write.mode("append")
            .partitionBy("received_at", "body")
        )
        writer.parquet(warehouse.source_location(tables.PAYLOADS))
        stream = read_table_stream(warehouse, tables.PAYLOADS)
        start(
            warehouse,
            "rows",
            stream,
            lambda batch_df: batches.append(collect_sorted(batch_df)),
        ).awaitTermination()
    assert batches == input_batches


def test_live_stream_after_backfill_processes_files_regardless_of_age(spark, tmp_path):
    source = write_source(
        tmp_path / "source", {tables.API_RESPONSES: [make_response("a", "x")]}
    )
    output = str(tmp_path / "output")
    landing = tmp_path / "landing"
    crawl.stream_fetch_health(spark, source, output)
    write_rows(
        landing / "old.parquet",
        tables.API_RESPONSES,
        [make_response("a", "x"), make_response("b", "x")],
    )
    os.utime(landing / "old.parquet", (1e9, 1e9))
    assert collect_sorted(
        crawl.stream_fetch_health(spark, source, output, str(landing)), "n_attempts"
    ) == [(2,)]
