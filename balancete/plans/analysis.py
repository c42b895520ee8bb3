"""Queries for analysts: scorecards, growth, screens, and segment and market comparisons."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from balancete.operators import analysis, market
from balancete.plans.facts import stored_facts
from balancete.plans.indicators import ttm_metrics
from balancete.plans.inputs import compute_current_indicators
from balancete.sources.tables import CATALOGUE, COMPANIES
from balancete.sources.warehouse import Warehouse


def company_scorecard(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Return one row per company with its name, ticker, segment and latest usable TTM indicators."""
    warehouse = Warehouse(spark, source, output)
    return analysis.build_scorecard(
        warehouse.read(COMPANIES),
        warehouse.read(CATALOGUE),
        compute_current_indicators(warehouse),
    )


def ttm_growth(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Compute year-over-year growth in TTM revenue, operating result and profit, and three-year revenue CAGR."""
    return analysis.compute_growth_rates(ttm_metrics(spark, source, output))


def roe_breakdown(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Decompose TTM return on equity into net margin, asset turnover and leverage (DuPont analysis)."""
    return analysis.decompose_roe(ttm_metrics(spark, source, output))


def quality_streaks(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Find companies with a high return and moderate debt for at least four consecutive quarters."""
    return analysis.find_quality_streaks(
        compute_current_indicators(Warehouse(spark, source, output))
    )


def common_size_statements(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Express balance sheet lines as a share of total assets and income statement lines as a share of revenue."""
    return analysis.compute_common_size_ratios(stored_facts(spark, source, output))


def line_changes(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Compute the year-over-year change in each statement line."""
    return analysis.compute_yoy_line_changes(stored_facts(spark, source, output))


def segment_ranking(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Return the top ten companies by return on invested capital for each segment and date."""
    warehouse = Warehouse(spark, source, output)
    return market.rank_within_segments(
        compute_current_indicators(warehouse), warehouse.read(CATALOGUE)
    )


def segment_totals(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Compute TTM totals and size-weighted ratios per segment and for the whole market at each date."""
    warehouse = Warehouse(spark, source, output)
    return market.compute_segment_totals(
        compute_current_indicators(warehouse), warehouse.read(CATALOGUE)
    )


def clipped_segment_margins(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Compute benchmark operating margins per segment and year, iteratively removing outliers until convergence."""
    warehouse = Warehouse(spark, source, output)
    return market.compute_clipped_segment_margins(
        compute_current_indicators(warehouse), warehouse.read(CATALOGUE)
    )


def indicator_quantiles(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Compute approximate market-wide percentiles of the main TTM ratios at each date."""
    return market.compute_indicator_quantiles(
        compute_current_indicators(Warehouse(spark, source, output))
    )
