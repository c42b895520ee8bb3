"""Streaming ingestion of payloads sent to the ingest endpoint."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from balancete.jobs.payloads import merge_payloads
from balancete.operators.payloads import check_payloads, latest_payload_facts
from balancete.operators.relational import null_safe_join
from balancete.sources.scratch import materialize
from balancete.sources.tables import LIVE_PAYLOAD_FACTS, PAYLOADS
from balancete.sources.warehouse import Warehouse
from balancete.statements import FACT_KEY
from balancete.streaming.increments import read_table_stream, start


def start_payload_ingest(
    warehouse: Warehouse, payloads: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Start a query that quarantines invalid payloads and merges valid ones into the statement store.

    ``live_payload_facts`` tracks the most recently received value, so an out-of-order payload cannot overwrite it.
    """

    def process_batch(batch_df: DataFrame) -> None:
        checked_df = materialize(check_payloads(batch_df), "payloads")
        incoming_df = materialize(latest_payload_facts(checked_df), "arrived")
        warehouse.upsert(LIVE_PAYLOAD_FACTS, incoming_df)
        current_df = warehouse.read(
            LIVE_PAYLOAD_FACTS, within=incoming_df.select("id_empresa").distinct()
        )
        merge_payloads(
            warehouse,
            checked_df,
            null_safe_join(
                incoming_df, current_df, [*FACT_KEY, "payload_id"], "left_semi"
            ),
        )

    return start(warehouse, "payload_ingest", payloads, process_batch, interval)


def stream_payload_ingest(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    landing: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Stream the payloads and return the latest value of each fact with its source payload ID."""
    warehouse = Warehouse(spark, source, output)
    start_payload_ingest(
        warehouse, read_table_stream(warehouse, PAYLOADS, landing), interval
    ).awaitTermination()
    return warehouse.read(LIVE_PAYLOAD_FACTS).drop("received_at")
