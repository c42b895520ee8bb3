"""Queries that return facts from the store, from payloads, and from filed values and their restatements."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from balancete.operators import payloads, restatements, store
from balancete.sources.tables import FILED_FACTS, LINES, PAYLOADS, REPORTS
from balancete.sources.warehouse import Warehouse


def stored_facts(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Return one stored value per company, statement, period and label."""
    warehouse = Warehouse(spark, source, output)
    return store.stored_facts(warehouse.read(REPORTS), warehouse.read(LINES))


def balance_alignment(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Return the stored facts with balance sheet start dates aligned to the year-to-date flows."""
    warehouse = Warehouse(spark, source, output)
    return store.align_balances(
        store.get_keyed_lines(warehouse.read(REPORTS), warehouse.read(LINES))
    )


def payload_facts(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Flatten each accepted payload to one value per statement, period and label."""
    return payloads.payload_facts(
        payloads.check_payloads(Warehouse(spark, source, output).read(PAYLOADS))
    )


def restatements_by_arrival(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Return one filed value per fact using upsert semantics: keep the latest load, breaking ties by latest filing."""
    return restatements.resolve_by_arrival(
        Warehouse(spark, source, output).read(FILED_FACTS)
    )


def restatements_by_filing(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Return each fact's value from its latest filing, flagging values that a backfill would have overwritten."""
    return restatements.resolve_by_filing(
        Warehouse(spark, source, output).read(FILED_FACTS)
    )


def restatement_history(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Return each fact's value history, with validity intervals based on filing dates."""
    return restatements.value_history(
        Warehouse(spark, source, output).read(FILED_FACTS)
    )
