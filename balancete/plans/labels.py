"""Queries that help to harmonise account labels and extend the metric registry."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from balancete.operators import labels
from balancete.plans.inputs import read_stored_lines
from balancete.sources.tables import FILED_FACTS, LINES
from balancete.sources.warehouse import Warehouse


def alias_candidates(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Find stored labels that fuzzy-match a standard metric's label but are silently missed by exact matching."""
    warehouse = Warehouse(spark, source, output)
    return labels.find_alias_candidates(
        read_stored_lines(warehouse), lines=warehouse.read(LINES)
    )


def similar_labels(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Find all pairs of near-duplicate labels within a statement."""
    return labels.find_similar_labels(
        read_stored_lines(Warehouse(spark, source, output))
    )


def label_synonym_groups(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Group the labels that companies have used for the same account."""
    return labels.find_synonym_groups(
        Warehouse(spark, source, output).read(FILED_FACTS)
    )


def frequent_unmapped_labels(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Find the most frequent stored labels that are not yet mapped to a metric."""
    return labels.find_frequent_unmapped_labels(
        Warehouse(spark, source, output).read(LINES)
    )
