"""Jobs that maintain the company catalogue and import or export it as CSV."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from balancete.operators.listing import (
    compute_catalogue_upserts,
    combine_snapshots_newest_first,
    check_snapshot_completeness,
    extract_snapshot_entries,
)
from balancete.plans.inputs import read_parsed_listing, read_catalogue
from balancete.sources.exchange import read_csv, write_csv
from balancete.sources.scratch import materialize
from balancete.sources.tables import CATALOGUE, INCOMPLETE_SNAPSHOTS, LISTING_ENTRIES
from balancete.sources.warehouse import Warehouse


def _load_complete_snapshot_entries(warehouse: Warehouse) -> DataFrame:
    """Return the entries of complete snapshots and record the other snapshots in ``incomplete_snapshots``.

    A snapshot with a missing or invalid page is excluded because it would make companies appear delisted.
    """
    pages = read_parsed_listing(warehouse)
    completeness = materialize(check_snapshot_completeness(pages), "completeness")
    warehouse.replace(INCOMPLETE_SNAPSHOTS, completeness.filter("NOT complete"))
    return extract_snapshot_entries(pages, completeness)


def publish_snapshot(warehouse: Warehouse) -> str:
    """Export the entries of complete listing snapshots as CSV and return the output path."""
    return write_csv(
        _load_complete_snapshot_entries(warehouse),
        f"{warehouse.output}/{LISTING_ENTRIES.name}.csv",
    )


def catalogue_snapshot(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Publish the entries of all complete company listing snapshots as CSV and record the incomplete snapshots."""
    return read_csv(
        spark, publish_snapshot(Warehouse(spark, source, output)), LISTING_ENTRIES
    )


def catalogue_refresh(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    catalogue_csv: str | None = None,
) -> DataFrame:
    """Upsert complete listing snapshots or a CSV into the current catalogue so that new issuers can be requested.

    Entries missing from the input are retained, since their section may not have been fully crawled.
    """
    warehouse = Warehouse(spark, source, output)
    if catalogue_csv:
        incoming_entries = read_catalogue(warehouse, catalogue_csv)
    else:
        incoming_entries = combine_snapshots_newest_first(
            materialize(_load_complete_snapshot_entries(warehouse), "entries")
        )
    warehouse.upsert(
        CATALOGUE,
        compute_catalogue_upserts(warehouse.read(CATALOGUE), incoming_entries),
    )
    return warehouse.read(CATALOGUE)


def catalogue_csv_scan(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Export the current catalogue as CSV and read it back with its schema, as a downstream consumer would."""
    warehouse = Warehouse(spark, source, output)
    return read_csv(
        spark,
        write_csv(
            warehouse.read(CATALOGUE), f"{warehouse.output}/{CATALOGUE.name}.csv"
        ),
        CATALOGUE,
    )
