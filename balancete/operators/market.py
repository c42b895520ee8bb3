"""Segment and market benchmarks for companies. Each function takes the output of ``trailing_indicators``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, desc, expr, percentile_approx, year

from balancete.operators.analysis import IS_OPERATING
from balancete.operators.companies import with_segment
from balancete.operators.formulas import DEFAULT_CONVENTIONS, FormulaConventions
from balancete.operators.relational import top_n_per_key
from balancete.operators.statistics import clip_outliers, exact_medians
from balancete.sources.scratch import materialize

_PERCENTILES = (10, 25, 50, 75, 90)
_PROFILED_RATIOS = ["roic", "roe", "margem_ebit", "divida_liquida_ebitda"]

# Accuracy for percentile_approx: the relative rank error within a group is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000


def rank_within_segments(
    indicators: DataFrame, catalogue: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` companies by ROIC for each segment and date, along with the segment median."""
    group_key = ["segmento", "data_fim"]
    eligible = with_segment(
        indicators.filter("receita_liquida > 0 AND capital_investido > 0"), catalogue
    )
    candidates = materialize(
        eligible.filter("segmento IS NOT NULL").select(
            *group_key, "id_empresa", "roic"
        ),
        "candidates",
    )
    top_companies = top_n_per_key(
        candidates, group_key, [desc("roic"), "id_empresa"], top_n
    )
    return top_companies.join(
        exact_medians(candidates, group_key, "roic"), group_key
    ).selectExpr(
        *group_key,
        "place",
        "id_empresa",
        "roic",
        "n_values AS n_peers",
        "median AS median_roic",
    )


def compute_segment_totals(
    indicators: DataFrame,
    catalogue: DataFrame,
    conventions: FormulaConventions = DEFAULT_CONVENTIONS,
) -> DataFrame:
    """Compute totals and size-weighted ratios for each date, per segment and for the whole market."""
    ratios = conventions.ratios(
        {
            "margem_ebit": ("sum(ebit)", "sum(receita_liquida)"),
            "roic": (conventions.net_of_tax("sum(ebit)"), "sum(capital_investido)"),
            "divida_liquida_ebitda": ("sum(divida_liquida)", "sum(ebitda)"),
        }
    )
    measures = {
        name: f"sum({name})" for name in ("receita_liquida", "ebitda", "divida_liquida")
    } | ratios
    grouped = with_segment(indicators.filter(IS_OPERATING), catalogue).groupingSets(
        [["data_fim", "segmento"], ["data_fim"]], "data_fim", "segmento"
    )
    totals = grouped.agg(
        expr("if(grouping(segmento) = 1, 'market', 'segment') AS coverage"),
        expr("count(*) AS n_companies"),
        *(expr(f"{formula} AS {name}") for name, formula in measures.items()),
    )
    return totals.selectExpr(
        "data_fim", "coverage", "segmento", "n_companies", *measures
    )


def compute_clipped_segment_margins(
    indicators: DataFrame, catalogue: DataFrame
) -> DataFrame:
    """Compute the mean and standard deviation of the operating margin per segment and year, excluding outliers."""
    margins = with_segment(indicators.filter("receita_liquida > 0"), catalogue).filter(
        "segmento IS NOT NULL"
    )
    group_key = ["segmento", "report_year"]
    return clip_outliers(
        margins.withColumn("report_year", year("data_fim")), group_key, "margem_ebit"
    ).selectExpr(
        *group_key,
        "n_values",
        "n_kept",
        "n_clips AS n_rounds",
        "mean AS mean_margin",
        "deviation AS sd_margin",
    )


def compute_indicator_quantiles(indicators: DataFrame) -> DataFrame:
    """Compute approximate market-wide percentiles of the main ratios for each date."""
    values = indicators.filter("receita_liquida > 0").unpivot(
        "data_fim", _PROFILED_RATIOS, "indicator", "valor"
    )
    probabilities = [percentile / 100 for percentile in _PERCENTILES]
    quantiles = (
        values.filter("valor IS NOT NULL")
        .groupBy("data_fim", "indicator")
        .agg(
            count("*").alias("n_values"),
            percentile_approx("valor", probabilities, _QUANTILE_ACCURACY).alias(
                "found"
            ),
        )
    )
    percentile_columns = [
        f"found[{i}] AS p{percentile}" for i, percentile in enumerate(_PERCENTILES)
    ]
    return quantiles.selectExpr(
        "data_fim", "indicator", "n_values", *percentile_columns
    )
