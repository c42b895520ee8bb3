"""Test shuffle volume and per-task buffering in jobs that process statement lines."""

import pyarrow as pa
import pytest

from balancete import session
from balancete.functions import html
from balancete.operators import filings, periods, relational, repair, store
from balancete.plans import facts, labels, quality
from balancete.plans.inputs import read_landed_documents, read_resolved_requests
from balancete.sources import scratch, tables
from balancete.sources.warehouse import Warehouse
from balancete.statements import ASSETS, COMPANY_STATEMENT_KEY, LIABILITIES
from balancete.streaming import filed_values
from tests.support import (
    FACT_SCHEMA,
    NOON,
    assert_rows,
    assert_matches_specification,
    parse_date,
    make_filed_value,
    make_df,
    make_store_rows,
    write_source,
)

PERIOD_END = parse_date("2022-12-31")
STORED_FACTS = [
    (company, ASSETS, None, PERIOD_END, f"Conta {n}", 1.0)
    for company in range(4)
    for n in range(500)
]
N_LINES = len(STORED_FACTS)


@pytest.fixture
def cluster(spark):
    """Return a session with automatic broadcast joins and partition coalescing disabled to simulate large tables."""
    cluster_session = spark.newSession()
    cluster_session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    cluster_session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return cluster_session


@pytest.fixture
def warehouse(cluster, tmp_path):
    """Return a warehouse with a few large reports and one filed value per stored fact."""
    filed_rows = [
        make_filed_value(n, 2.0, company=fact[0], label=fact[4])
        for n, fact in enumerate(STORED_FACTS)
    ]
    return Warehouse(
        cluster,
        write_source(
            tmp_path, make_store_rows(STORED_FACTS) | {tables.FILED_FACTS: filed_rows}
        ),
    )


def shuffled_rows(query):
    """Run a query and return the total number of shuffle records written."""

    def count_shuffle_records(node):
        name = node.nodeName()
        if name == "AdaptiveSparkPlan":
            return count_shuffle_records(node.executedPlan())
        if name.endswith("QueryStage"):
            return count_shuffle_records(node.plan())
        n_written = (
            node.metrics().apply("shuffleRecordsWritten").value()
            if name == "Exchange"
            else 0
        )
        return n_written + sum(
            count_shuffle_records(node.children().apply(n))
            for n in range(node.children().size())
        )

    query.collect()
    return count_shuffle_records(query._jdf.queryExecution().executedPlan())


def rows_held_by_readers(query):
    """Run a query and count the rows output by aggregates and window group limits in its scan stages."""

    def count_buffered_rows(node, n_buffered):
        name = node.nodeName()
        if name == "AdaptiveSparkPlan":
            return count_buffered_rows(node.executedPlan(), 0)
        if name.endswith("QueryStage"):
            return count_buffered_rows(node.plan(), 0)
        if name.startswith("Scan"):
            return n_buffered
        if name.endswith(("Aggregate", "WindowGroupLimit")):
            n_buffered += node.metrics().apply("numOutputRows").value()
        return sum(
            count_buffered_rows(node.children().apply(n), n_buffered)
            for n in range(node.children().size())
        )

    query.collect()
    return count_buffered_rows(query._jdf.queryExecution().executedPlan(), 0)


def spy_on_materialize(module_name, monkeypatch):
    """Patch `materialize` in an operator module and return a list that records each DataFrame passed to it."""
    intermediate_dfs = []

    def materialize(df, purpose):
        intermediate_dfs.append(df)
        return scratch.materialize(df, purpose)

    monkeypatch.setattr(f"balancete.operators.{module_name}.materialize", materialize)
    return intermediate_dfs


def is_clustered(df):
    key_partitions = df.selectExpr(
        *COMPANY_STATEMENT_KEY, "spark_partition_id()"
    ).collect()
    return len(set(key_partitions)) == len({row[:2] for row in key_partitions}) > 0


def make_incoming_facts(spark, *line_labels):
    rows = [(1, ASSETS, None, PERIOD_END, label, 3.0, NOON) for label in line_labels]
    return make_df(spark, f"{FACT_SCHEMA}, landed_at timestamp_ntz", rows)


def assert_read_in_many_tasks(query, warehouse, table, monkeypatch):
    monkeypatch.setattr(session, "SPLIT_BYTES", 4096)
    query(warehouse.spark, warehouse.source)
    assert (
        warehouse.spark.read.parquet(
            warehouse.source_location(table)
        ).rdd.getNumPartitions()
        > 1
    )


def test_partition_count_scales_with_table_size_without_increasing_split_size(cluster):
    split_key = "spark.sql.files.maxPartitionBytes"
    partitions_key = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    session.tune_parallelism(cluster, 1000)
    assert cluster.conf.get(split_key, None) is None
    cluster.conf.set(split_key, "1m")
    for n_partitions in (500, 100):
        session.tune_parallelism(
            cluster, n_partitions * session.FILE_BYTES_PER_SHUFFLE_PARTITION
        )
    assert (cluster.conf.get(split_key), cluster.conf.get(partitions_key)) == (
        "1m",
        "500",
    )


def test_reading_lines_by_report_applies_all_upserts_and_deletes(cluster, warehouse):
    def make_lines_df(*rows):
        return make_df(cluster, tables.LINES.schema, rows)

    warehouse.upsert(
        tables.LINES, make_lines_df((1, 1, "Conta 0", 5.0), (9000, 2, "Nova", 6.0))
    )
    warehouse.upsert(
        tables.LINES,
        make_lines_df((1, 1, "Outra", None)),
        clear=make_lines_df((2, 1, None, None)),
    )
    actual_df = warehouse.read_children(tables.LINES, warehouse.read(tables.REPORTS))
    assert_rows(actual_df, warehouse.read(tables.LINES).collect())


def test_stream_does_not_shuffle_before_merge_without_late_data(
    cluster, warehouse, monkeypatch
):
    shuffle_counts = []
    monkeypatch.setattr("balancete.sources.scratch._ONE_PARTITION_BYTES", 0)
    monkeypatch.setattr(
        filed_values,
        "load_filed_values",
        lambda _, latest_df: shuffle_counts.append(shuffled_rows(latest_df)),
    )
    cluster.conf.set("spark.sql.autoBroadcastJoinThreshold", "1k")
    filed_values.stream_ingest_refresh(cluster, warehouse.source)
    assert shuffle_counts == [0]


def test_stored_facts_shuffles_lines_once(warehouse):
    facts_df = store.stored_facts(
        warehouse.read(tables.REPORTS), warehouse.read(tables.LINES)
    )
    assert N_LINES <= shuffled_rows(facts_df) < 1.1 * N_LINES


def test_exported_tables_use_zstd_compression(warehouse):
    warehouse.replace(tables.EXPORTED_LINES, warehouse.read(tables.LINES))
    assert {
        file.split(".")[-2]
        for file in warehouse.read(tables.EXPORTED_LINES).inputFiles()
    } == {"zstd"}


def test_repair_shuffles_lines_of_valid_reports_at_most_once(warehouse):
    merged_df = repair.merge_lines(
        warehouse.read(tables.LINES),
        repair.merge_reports(warehouse.read(tables.REPORTS)),
    )
    assert shuffled_rows(merged_df) < 1.1 * N_LINES


def test_crawled_facts_are_partitioned_by_company_and_statement(
    cluster, small_source, monkeypatch
):
    monkeypatch.setattr("balancete.sources.scratch._ONE_PARTITION_BYTES", 0)
    source_warehouse = Warehouse(cluster, small_source)
    crawl = filings.build_crawl(
        read_resolved_requests(source_warehouse),
        read_landed_documents(source_warehouse),
    )
    assert is_clustered(filings.extract_crawled_facts(crawl))


@pytest.mark.parametrize("corrected", [False, True])
def test_non_metric_lines_produce_a_period_without_being_shuffled(warehouse, corrected):
    view_df = periods.build_period_view(
        *map(warehouse.read, (tables.COMPANIES, tables.REPORTS, tables.LINES)),
        corrected,
    )
    assert shuffled_rows(view_df) < 0.1 * N_LINES
    assert_rows(
        view_df.select("id_empresa", "ativo_total"),
        [(company, 0) for company in range(4)],
    )


@pytest.mark.parametrize(
    "name", ["restatements_by_arrival", "restatements_by_filing", "restatement_history"]
)
def test_restatements_match_specification_with_skewed_keys(
    spark, odd_source, monkeypatch, name
):
    monkeypatch.setattr(relational, "CROWDED_GROUP_ROWS", 20)
    assert_matches_specification(
        getattr(facts, name)(spark, odd_source), odd_source, name
    )


def test_store_audit_uses_small_input_splits(warehouse, monkeypatch):
    assert_read_in_many_tasks(
        quality.store_integrity_audit, warehouse, tables.LINES, monkeypatch
    )


def test_alias_search_uses_small_input_splits_and_shuffle_partitions(
    cluster, warehouse, monkeypatch
):
    assert_read_in_many_tasks(
        labels.alias_candidates, warehouse, tables.LINES, monkeypatch
    )
    assert (
        int(cluster.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes"))
        == session.SHUFFLE_PARTITION_BYTES
    )


def test_pages_are_converted_to_python_objects_in_chunks(monkeypatch):
    monkeypatch.setattr(html, "SLICE_CHARACTERS", 4)
    pages = pa.array(["ab", None, "cd", "efghi", ""])
    assert list(html._extract_in_chunks(pages, len)) == [[2, None, 2], [5], [0]]


def test_duplicate_detection_does_not_buffer_lines_in_scan_tasks(
    cluster, warehouse, monkeypatch
):
    intermediate_dfs = spy_on_materialize("quality", monkeypatch)
    violations_df = quality.store_integrity_audit(cluster, warehouse.source)
    assert (
        sum(map(rows_held_by_readers, [*intermediate_dfs, violations_df]))
        < 0.1 * N_LINES
    )
    assert_rows(violations_df, [])


def test_store_audit_matches_specification_with_skewed_keys(
    cluster, odd_source, monkeypatch
):
    monkeypatch.setattr(relational, "CROWDED_GROUP_ROWS", 3)
    assert_matches_specification(
        quality.store_integrity_audit(cluster, odd_source),
        odd_source,
        "store_integrity_audit",
    )


def test_companies_are_counted_only_for_labels_that_fuzzy_match_a_metric(
    cluster, tmp_path, monkeypatch
):
    misspelled_facts = [
        (company, ASSETS, None, PERIOD_END, "ATIVO TOTAL", 1.0) for company in (1, 1, 2)
    ]
    other_statement_fact = (3, LIABILITIES, None, PERIOD_END, "ATIVO TOTAL", 1.0)
    source = write_source(
        tmp_path,
        make_store_rows([*STORED_FACTS, *misspelled_facts, other_statement_fact]),
    )
    cluster.conf.set("spark.sql.autoBroadcastJoinThreshold", "10k")
    intermediate_dfs = spy_on_materialize("labels", monkeypatch)
    candidates_df = labels.alias_candidates(cluster, source)
    assert sum(map(shuffled_rows, [*intermediate_dfs, candidates_df])) < 0.3 * N_LINES
    assert_rows(candidates_df, [("ativo_total", "ATIVO TOTAL", 1.0, 2)])
