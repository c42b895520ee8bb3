"""Streaming jobs over filed facts: store ingestion and indicator refresh, restatement alerts and filing status."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from balancete.functions.numbers import finite_or_null
from balancete.jobs.indicators import refresh_indicators
from balancete.jobs.store import load_filed_values
from balancete.metrics import STANDARD_METRICS
from balancete.operators.restatements import first_and_latest, resolve
from balancete.sources.scratch import materialize
from balancete.sources.tables import (
    FILED_FACTS,
    FILING_STATUS,
    LIVE_FACTS,
    LIVE_INDICATORS,
    RESTATEMENT_ALERTS,
    STATEMENT_ARRIVALS,
)
from balancete.sources.warehouse import Warehouse
from balancete.statements import FILING_ORDER, FILING_KEY
from balancete.streaming.increments import read_table_stream, start

# The four financial statements required to compute the indicators.
_REQUIRED_STATEMENTS = sorted({metric.statement for metric in STANDARD_METRICS})


def start_ingest_refresh(
    warehouse: Warehouse, filed: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Start a query that merges filed values into the statement store and refreshes affected companies' indicators.

    ``live_facts`` tracks the latest filing of each fact, so a late-arriving older filing is never written to the store.
    ``live_indicators`` holds only current rows for the affected companies, whereas the indicator table has no deletes.
    """

    def process_batch(batch_df: DataFrame) -> None:
        incoming_df = materialize(
            resolve(batch_df.drop("conta"), FILING_ORDER), "arrived"
        )
        affected_companies = materialize(
            incoming_df.select("id_empresa").distinct(), "touched"
        )
        warehouse.upsert(LIVE_FACTS, incoming_df)
        # Compare IDs only. As long as few rows are stale, they can be filtered out without shuffling the rest.
        stale_ids = incoming_df.select("fact_id").join(
            warehouse.read(LIVE_FACTS, within=affected_companies),
            "fact_id",
            "left_anti",
        )
        load_filed_values(
            warehouse,
            incoming_df.join(materialize(stale_ids, "late"), "fact_id", "left_anti"),
        )
        # Recompute each company's full history: a restatement affects later dates and can change the selected label.
        warehouse.upsert(
            LIVE_INDICATORS,
            refresh_indicators(warehouse, affected_companies),
            clear=affected_companies,
        )

    return start(warehouse, "ingest_refresh", filed, process_batch, interval)


def stream_ingest_refresh(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    landing: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Stream filed values into the store and return the indicators of the affected companies."""
    warehouse = Warehouse(spark, source, output)
    start_ingest_refresh(
        warehouse, read_table_stream(warehouse, FILED_FACTS, landing), interval
    ).awaitTermination()
    return warehouse.read(LIVE_INDICATORS)


def start_restatement_alerts(
    warehouse: Warehouse,
    filed: DataFrame,
    interval: str | None = None,
    percent: float = 1.0,
) -> StreamingQuery:
    """Maintain ``restatement_alerts``: facts whose latest value differs from the first by more than ``percent``.

    The state store holds each fact's first and latest values, so micro-batch cost does not grow with the history.
    """
    finite_df = filed.filter(finite_or_null("valor").isNotNull())
    # A fact whose value never changed has no alert to raise or clear.
    restated_df = first_and_latest(
        finite_df, "min(valor) < max(valor) AS has_varied"
    ).filter("has_varied")
    exceeds_threshold = (
        expr("100 * abs(latest_valor - first_valor)") > F.abs("first_valor") * percent
    )

    def process_batch(batch_df: DataFrame) -> None:
        facts = materialize(batch_df, "varied")
        warehouse.upsert(
            RESTATEMENT_ALERTS,
            facts.filter(exceeds_threshold),
            clear=facts.filter(~exceeds_threshold),
        )

    return start(warehouse, "restatement_alerts", restated_df, process_batch, interval)


def stream_restatement_alerts(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    landing: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Stream filed values and return the facts that a later filing restated by more than one percent."""
    warehouse = Warehouse(spark, source, output)
    start_restatement_alerts(
        warehouse, read_table_stream(warehouse, FILED_FACTS, landing), interval
    ).awaitTermination()
    return warehouse.read(RESTATEMENT_ALERTS)


def _compute_filing_status(arrivals: DataFrame) -> DataFrame:
    first_arrivals_sql = ", ".join(
        f"min(landed_at) FILTER (WHERE tipo_relatorio = '{title}')"
        for title in _REQUIRED_STATEMENTS
    )
    filings = arrivals.groupBy(*FILING_KEY).agg(
        expr("count(DISTINCT batch_id) AS n_batches"),
        expr("min(landed_at) AS first_landed_at"),
        expr(f"array_compact(array({first_arrivals_sql})) AS arrived"),
    )
    completed_at = expr(
        f"if(size(arrived) = {len(_REQUIRED_STATEMENTS)}, array_max(arrived), NULL)"
    )
    return filings.withColumn("completed_at", completed_at).selectExpr(
        "*",
        "size(arrived) AS n_required",
        "datediff(date(completed_at), filing_date) AS lag_days",
    )


def start_filing_completeness(
    warehouse: Warehouse, filed: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Maintain ``filing_status``: which filings have all four required statements, and when each became complete."""

    def process_batch(batch_df: DataFrame) -> None:
        first_arrivals = batch_df.groupBy(
            *FILING_KEY, "batch_id", "tipo_relatorio"
        ).agg(F.min("landed_at").alias("landed_at"))
        arrivals = materialize(first_arrivals, "arrivals")
        warehouse.upsert(STATEMENT_ARRIVALS, arrivals)
        affected_filings = arrivals.select(*FILING_KEY).distinct()
        warehouse.upsert(
            FILING_STATUS,
            _compute_filing_status(
                warehouse.read(STATEMENT_ARRIVALS, within=affected_filings)
            ),
        )

    return start(warehouse, "filing_completeness", filed, process_batch, interval)


def stream_filing_completeness(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    landing: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Stream filed values and return each filing's completeness status and completion lag."""
    warehouse = Warehouse(spark, source, output)
    start_filing_completeness(
        warehouse, read_table_stream(warehouse, FILED_FACTS, landing), interval
    ).awaitTermination()
    return warehouse.read(FILING_STATUS)
