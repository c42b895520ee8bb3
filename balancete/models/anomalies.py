"""Rank filings by anomaly score.

Each filing is represented by a few financial ratios. Each ratio is compared with two baselines: the company median and
the segment median. Deviations are scaled by the typical deviation within the segment to give robust z-scores. Using
medians prevents the outliers being detected from distorting the baselines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, desc, expr, median

from balancete.functions.numbers import finite_or_null
from balancete.metrics import FLOW, STANDARD_METRICS, TOTAL_LIABILITIES_AND_EQUITY
from balancete.operators.companies import with_segment
from balancete.operators.relational import earliest_per_key, null_safe_join
from balancete.operators.series import match_metric_facts
from balancete.operators.statistics import with_global_rank
from balancete.sources.scratch import materialize
from balancete.statements import FILING_KEY

_METRICS = (*STANDARD_METRICS, TOTAL_LIABILITIES_AND_EQUITY)

# ``asinh`` is roughly linear for typical ratios and logarithmic for extreme ones.
_FEATURES = {
    "size": "asinh(ativo_total)",
    "asset_turnover": "ln(try_divide(receita_liquida, ativo_total))",
    "operating_margin": "asinh(try_divide(ebit, receita_liquida))",
    "net_margin": "asinh(try_divide(lucro_liquido, receita_liquida))",
    "cash_share": "asinh(try_divide(caixa_e_equivalentes, ativo_total))",
    "current_liability_share": "asinh(try_divide(passivo_circulante, ativo_total))",
    "equity_share": "asinh(try_divide(patrimonio_liquido, ativo_total))",
    "imbalance": "asinh(try_divide(passivo_total - ativo_total, ativo_total))",
}

# Converts a median absolute deviation (MAD) to a standard deviation, assuming a normal distribution.
_NORMAL_CONSISTENCY = 1.4826
# Lower bound on the scale, so near-constant features such as the imbalance are measured in percentage points.
_MIN_SPREAD = 0.01
# Deviation from peers often just reflects the business model; deviation from a company's own history matters more.
_PEER_WEIGHT = 0.25


def _build_features(filed_facts: DataFrame) -> DataFrame:
    """Return one row per filing and non-null feature, using current-period facts with flows annualized."""
    current_facts = filed_facts.filter("data_fim = filing_date").filter(
        finite_or_null("valor").isNotNull()
    )
    metric_values = earliest_per_key(
        match_metric_facts(
            current_facts, _METRICS, by=[*FILING_KEY, "batch_id", "fact_id"]
        ),
        [*FILING_KEY, "metric"],
        [desc("batch_id"), "priority", "data_inicio", desc("fact_id")],
    )
    annualized_sql = f"if(kind = '{FLOW}', try_divide(valor * 365, datediff(data_fim, data_inicio) + 1), valor)"
    pivoted = metric_values.groupBy(*FILING_KEY).agg(
        *(
            expr(
                f"max({annualized_sql}) FILTER (WHERE metric = '{metric.name}') AS {metric.name}"
            )
            for metric in _METRICS
        )
    )
    features = [expr(formula).alias(name) for name, formula in _FEATURES.items()]
    return pivoted.unpivot(list(FILING_KEY), features, "feature", "value").filter(
        "value IS NOT NULL"
    )


def _with_robust_z_scores(features: DataFrame) -> DataFrame:
    """Add absolute robust z-scores relative to the company median (``own``) and the segment median (``peer``)."""
    # A company has at most one value per filing date, so the window partitions stay small.
    company_median = median("value").over(Window.partitionBy("id_empresa", "feature"))
    centred = materialize(
        features.withColumn("shift", col("value") - company_median), "features"
    )
    segment_stats = centred.groupBy("segmento", "feature").agg(
        expr("percentile_approx(value, array(0.25, 0.5, 0.75)) AS quartiles"),
        expr("percentile_approx(abs(shift), 0.5) AS usual_shift"),
    )

    def z_score_sql(deviation: str, mad: str) -> str:
        return (
            f"abs({deviation}) / greatest({_NORMAL_CONSISTENCY} * {mad}, {_MIN_SPREAD})"
        )

    return null_safe_join(centred, segment_stats, ["segmento", "feature"]).selectExpr(
        "*",
        f"{z_score_sql('shift', 'usual_shift')} AS own",
        f"{z_score_sql('value - quartiles[1]', '(quartiles[2] - quartiles[0]) / 2')} AS peer",
    )


def score_filings(filed_facts: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Return each filing's ``anomaly_score``, top contributing feature and rank (``place``, 1 is most anomalous).

    Scores are root mean squares of robust z-scores. A filing with no features scores 0.
    """
    contribution_sql = f"{1 - _PEER_WEIGHT} * own * own + {_PEER_WEIGHT} * peer * peer"
    scores = (
        _with_robust_z_scores(with_segment(_build_features(filed_facts), catalogue))
        .groupBy(*FILING_KEY)
        .agg(
            expr("count(*) AS n_features"),
            expr("sqrt(avg(own * own)) AS own_score"),
            expr("sqrt(avg(peer * peer)) AS peer_score"),
            expr(f"round(sqrt(avg({contribution_sql})), 9) AS anomaly_score"),
            expr(f"max(struct({contribution_sql}, feature)).feature AS main_feature"),
        )
    )
    filings = with_segment(filed_facts.select(*FILING_KEY).distinct(), catalogue)
    scored = filings.join(scores, list(FILING_KEY), "left").fillna(
        0, ["n_features", "anomaly_score"]
    )
    return with_global_rank(materialize(scored, "scores"), "anomaly_score")
