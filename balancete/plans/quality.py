"""Queries for data quality checks and calculation audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from balancete.operators import audits, quality
from balancete.plans.inputs import read_stored_lines
from balancete.sources.tables import COMPANIES, FILED_FACTS, LINES, REPORTS
from balancete.sources.warehouse import Warehouse


def store_integrity_audit(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Find stored reports and lines with duplicate natural keys, orphaned foreign keys or missing values."""
    warehouse = Warehouse(spark, source, output)
    return quality.find_integrity_violations(
        warehouse.read(COMPANIES), warehouse.read(REPORTS), warehouse.read(LINES)
    )


def fiscal_calendars(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Infer each company's fiscal year start month and report whether the TTM calculation supports it."""
    return quality.infer_fiscal_calendars(
        Warehouse(spark, source, output).read(REPORTS)
    )


def filing_gaps(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Find ranges of consecutive quarters missing from each company's statements, for planning backfills."""
    return quality.find_filing_gaps(Warehouse(spark, source, output).read(REPORTS))


def balance_check(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Check whether total assets equal liabilities plus equity in each stored balance sheet."""
    return quality.check_balance_equation(
        read_stored_lines(Warehouse(spark, source, output))
    )


def unit_error_check(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Find balance sheets that appear to be filed in the wrong unit. The store records neither unit nor currency."""
    return quality.find_unit_errors(read_stored_lines(Warehouse(spark, source, output)))


def suffix_drift(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Find labels that map to a different account than in the previous filing."""
    return quality.detect_suffix_drift(
        Warehouse(spark, source, output).read(FILED_FACTS)
    )


def account_tree_rollup(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Reconcile each filed subtotal with the sum of its leaf accounts."""
    return quality.reconcile_subtotals(
        Warehouse(spark, source, output).read(FILED_FACTS)
    )


def filing_volume_profile(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Count rows and estimate distinct companies, labels and facts per statement and year, for sizing loads."""
    return quality.profile_volume(Warehouse(spark, source, output).read(FILED_FACTS))


def metric_coverage(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Report each company's missing metrics and the number of dates dropped by selecting a single label."""
    return audits.compute_metric_coverage(
        read_stored_lines(Warehouse(spark, source, output))
    )


def ttm_audit(spark: SparkSession, source: str, output: str | None = None) -> DataFrame:
    """Reconcile each TTM flow with its four quarters to detect restatements and mixed fiscal calendars."""
    return audits.audit_trailing_flows(
        read_stored_lines(Warehouse(spark, source, output))
    )


def indicator_reconciliation(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Compare the three indicator variants over full calendar years."""
    warehouse = Warehouse(spark, source, output)
    return audits.reconcile_indicator_variants(
        warehouse.read(COMPANIES), warehouse.read(REPORTS), warehouse.read(LINES)
    )
