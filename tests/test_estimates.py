"""Validate approximate and iterative queries against exact results."""

import bisect
import itertools
from collections import defaultdict

from balancete.plans.analysis import clipped_segment_margins, indicator_quantiles
from balancete.plans.quality import filing_volume_profile
from tests.support import (
    assert_rows,
    reference_sigma_clip,
    run_sql,
    fetch_specification_rows,
)


def test_approximate_quantiles_are_within_rank_tolerance(spark, any_source):
    ratios = ["roic", "roe", "margem_ebit", "divida_liquida_ebitda"]
    groups = defaultdict(list)
    indicators = fetch_specification_rows(
        any_source, "ttm_indicators", ["data_fim", "receita_liquida", *ratios]
    )
    for date, revenue, *values in indicators:
        for name, value in zip(ratios, values):
            if revenue > 0 and value is not None:
                bisect.insort(groups[date, name], value)

    actual = indicator_quantiles(spark, any_source).collect()
    assert {(row.data_fim, row.indicator): row.n_values for row in actual} == {
        key: len(group) for key, group in groups.items()
    }
    for row, percentile in itertools.product(actual, (10, 25, 50, 75, 90)):
        ranks = [
            rank
            for rank, x in enumerate(groups[row.data_fim, row.indicator], 1)
            if x == row[f"p{percentile}"]
        ]
        assert (
            min(abs(rank - percentile / 100 * row.n_values) for rank in ranks)
            <= 0.01 * row.n_values + 1
        )


def test_filing_volume_estimates_are_within_tolerance(spark, any_source):
    expected = run_sql(
        any_source,
        """SELECT tipo_relatorio, year(filing_date), count(*), count(DISTINCT id_empresa), count(DISTINCT descricao),
                  count(DISTINCT (id_empresa, data_inicio, data_fim, descricao))
           FROM filed_facts GROUP BY tipo_relatorio, ROLLUP (year(filing_date))""",
    ).fetchall()
    actual = {
        row[:2]: row[2:] for row in filing_volume_profile(spark, any_source).collect()
    }
    assert len(actual) == len(expected)
    for title, year, n_rows, *distinct_counts in expected:
        assert actual[title, year][0] == n_rows
        assert all(
            abs(estimate - n) <= max(2, 0.05 * n)
            for estimate, n in zip(actual[title, year][1:], distinct_counts)
        )


def test_segment_margins_are_clipped_per_segment_and_year(spark, any_source):
    segments = dict(
        fetch_specification_rows(
            any_source, "company_segments", ["id_empresa", "segmento"]
        )
    )
    columns = ["id_empresa", "data_fim", "receita_liquida", "margem_ebit"]
    groups = defaultdict(list)
    for company, date, revenue, margin in fetch_specification_rows(
        any_source, "ttm_indicators", columns
    ):
        if revenue > 0 and segments.get(company) is not None:
            groups[segments[company], date.year].append(margin)
    assert_rows(
        clipped_segment_margins(spark, any_source),
        [(*key, *reference_sigma_clip(margins)) for key, margins in groups.items()],
    )
