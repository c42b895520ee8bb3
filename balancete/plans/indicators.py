"""Queries for trailing-twelve-month (TTM), single-period and point-in-time metrics and indicators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from balancete.metrics import FLOW_METRICS, build_registry_table
from balancete.operators import histories, periods, restatements, series, trailing
from balancete.operators.quality import infer_fiscal_calendars
from balancete.plans.facts import stored_facts
from balancete.plans.inputs import compute_current_indicators, read_stored_lines
from balancete.sources.scratch import materialize
from balancete.sources.tables import CUSTOM_METRICS, FILED_FACTS, LINES, REPORTS
from balancete.sources.warehouse import Warehouse


def metric_facts(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Return the stored facts that match any registered label of the 14 standard metrics."""
    return series.match_metric_facts(stored_facts(spark, source, output))


def metric_series(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Return one time series per company and metric, with label aliases resolved."""
    return series.metric_series(read_stored_lines(Warehouse(spark, source, output)))


def discrete_quarters(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Return single-quarter flows, derived from cumulative statements where they were not filed separately."""
    flows = series.metric_series(
        read_stored_lines(Warehouse(spark, source, output)), FLOW_METRICS
    )
    return series.derive_discrete_quarters(flows)


def ttm_flows(spark: SparkSession, source: str, output: str | None = None) -> DataFrame:
    """Compute TTM values of the six flow metrics at each reporting date."""
    values = trailing.metric_values(
        read_stored_lines(Warehouse(spark, source, output)), FLOW_METRICS
    )
    return values.selectExpr("id_empresa", "data_fim", "metric", "valor AS ttm")


def ttm_metrics(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Return TTM flows and closing balances as columns for each reporting date, null where missing."""
    return trailing.trailing_metrics(
        read_stored_lines(Warehouse(spark, source, output))
    )


def ttm_indicators(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Compute TTM returns, margins, EBITDA and debt at each reporting date, ordered by company and date."""
    return compute_current_indicators(Warehouse(spark, source, output)).orderBy(
        "id_empresa", "data_fim"
    )


def ttm_indicators_unfilled(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Compute TTM indicators with missing inputs left null, so that an unknown return is not reported as zero."""
    return trailing.trailing_indicators(
        read_stored_lines(Warehouse(spark, source, output)), fill_missing=False
    )


def ttm_indicators_any_calendar(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Compute TTM indicators using each company's fiscal calendar (any start month), ordered by company and date."""
    warehouse = Warehouse(spark, source, output)
    metrics = histories.compute_fiscal_calendar_metrics(
        read_stored_lines(warehouse), infer_fiscal_calendars(warehouse.read(REPORTS))
    )
    return trailing.compute_indicators(metrics).orderBy("id_empresa", "data_fim")


def indicator_lineage(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Trace each TTM indicator input to its stored source line, including inputs that have none."""
    return histories.build_indicator_lineage(
        read_stored_lines(Warehouse(spark, source, output))
    )


def custom_metric_values(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Compute user-defined and standard metrics at each reporting date: TTM for flows, closing values for balances."""
    warehouse = Warehouse(spark, source, output)
    registry = materialize(
        build_registry_table(spark, warehouse.read(CUSTOM_METRICS)), "registry"
    )
    return histories.compute_metric_values(read_stored_lines(warehouse), registry)


def period_inputs(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Pivot the 14 metrics by company and exact period."""
    warehouse = Warehouse(spark, source, output)
    return periods.period_inputs(warehouse.read(REPORTS), warehouse.read(LINES))


def period_indicators_strict(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Compute 13 indicators per period, each only where all of its inputs were filed."""
    return periods.compute_strict_indicators(period_inputs(spark, source, output))


def period_report(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Build the analyst report: twelve indicators for each period with complete inputs, latest first."""
    return periods.build_period_report(period_inputs(spark, source, output))


def restatement_impact(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Compare restated TTM revenue, profit and return on equity with the originally reported figures."""
    return restatements.restatement_impact(
        Warehouse(spark, source, output).read(FILED_FACTS)
    )


def point_in_time_ttm(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Return each company's latest indicators as known at each year end, for backtests without look-ahead bias."""
    as_of_indicators = restatements.indicators_known_at_year_ends(
        Warehouse(spark, source, output).read(FILED_FACTS)
    )
    return as_of_indicators.select(
        "known_on",
        "id_empresa",
        "data_fim",
        "receita_liquida",
        "ebitda",
        "roic",
        "roe",
        "divida_liquida_ebitda",
    )
