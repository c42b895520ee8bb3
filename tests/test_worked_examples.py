"""Test queries on small synthetic datasets against hand-calculated expected values."""

import math

import pytest

from balancete.metrics import METRICS_BY_NAME, REVENUE
from balancete.plans import analysis, companies, facts, indicators, labels, quality
from balancete.sources import tables
from balancete.statements import ASSETS, CASH_FLOW, INCOME, LIABILITIES
from tests.documents import make_listing_snapshot
from tests.support import (
    NOON,
    assert_rows,
    parse_date,
    make_filed_value,
    collect_sorted,
    make_store_rows,
    write_source,
)

END_21, END_22, END_23 = (parse_date(f"{year}-12-31") for year in (2021, 2022, 2023))
QUARTER_ENDS = ("03-31", "06-30", "09-30", "12-31")


def make_metric_facts(company, start, end, **values):
    """Build facts using each metric's first label. Flows cover the period; balances are as of its end date."""
    metric_values = ((METRICS_BY_NAME[name], value) for name, value in values.items())
    return [
        (
            company,
            metric.statement,
            parse_date(start) if metric.kind == "flow" else None,
            parse_date(end),
            metric.labels[0],
            value,
        )
        for metric, value in metric_values
    ]


def make_annual_facts(company, year, **values):
    return make_metric_facts(company, f"{year}-01-01", f"{year}-12-31", **values)


@pytest.fixture
def run(spark, tmp_path):
    return lambda query, table_rows: query(spark, write_source(tmp_path, table_rows))


@pytest.fixture(scope="module")
def market(tmp_path_factory):
    """Write a source where three companies have two years of data and 2023 invested capital of 660, 330 and 66."""
    fact_rows = [
        *make_annual_facts(
            1, 2022, receita_liquida=800, ebit=50, lucro_liquido=1, deprec=1
        ),
        *make_annual_facts(
            1,
            2023,
            receita_liquida=1000,
            ebit=100,
            lucro_liquido=70,
            deprec=20,
            ativo_total=700,
        ),
        *make_annual_facts(
            1,
            2023,
            passivo_circulante=300,
            total_emprestimos_e_financiamentos=280,
            caixa_e_equivalentes=20,
        ),
        *make_annual_facts(1, 2023, patrimonio_liquido=350),
        *make_annual_facts(2, 2022, receita_liquida=1, ebit=1),
        *make_annual_facts(2, 2023, receita_liquida=600, ebit=100, ativo_total=330),
        *make_annual_facts(3, 2022, receita_liquida=1, ebit=1),
        *make_annual_facts(3, 2023, receita_liquida=400, ebit=-40, ativo_total=66),
        *make_annual_facts(4, 2023, ativo_total=5),
    ]
    catalogue_rows = [
        (1, "A", 1, "A", "Steel"),
        (2, "B", 2, "B", "Steel"),
        (3, "C", 3, "C", None),
        (4, "C", 3, "C", "Steel"),
    ]
    return write_source(
        tmp_path_factory.mktemp("market"),
        make_store_rows(fact_rows) | {tables.CATALOGUE: catalogue_rows},
    )


def test_scorecard_has_one_row_per_company_with_latest_valid_indicators(spark, market):
    scorecard_df = analysis.company_scorecard(spark, market)
    assert_rows(
        scorecard_df.select(
            "id_empresa", "segmento", "data_fim", "ebitda", "roic", "roe"
        ),
        [
            (1, "Steel", END_23, 120, 0.1, 0.2),
            (2, "Steel", END_23, 100, 0.2, None),
            (3, None, END_23, -40, -0.4, None),
            (4, None, None, None, None, None),
        ],
    )


def test_segment_ranking_and_totals(spark, market):
    expected_ranking = [
        ("Steel", END_23, 1, 2, 0.2, 2, 0.15),
        ("Steel", END_23, 2, 1, 0.1, 2, 0.15),
    ]
    assert_rows(analysis.segment_ranking(spark, market), expected_ranking)
    assert_rows(
        analysis.segment_totals(spark, market),
        [
            (
                END_23,
                "segment",
                "Steel",
                2,
                1600,
                220,
                260,
                200 / 1600,
                132 / 990,
                260 / 220,
            ),
            (END_23, "segment", None, 1, 400, -40, 0, -0.1, -0.4, 0),
            (END_23, "market", None, 3, 2000, 180, 260, 0.08, 0.1, 260 / 180),
        ],
    )


def test_roe_decomposes_into_margin_turnover_and_leverage(spark, market):
    assert_rows(
        analysis.roe_breakdown(spark, market), [(1, END_23, 0.07, 1000 / 700, 2, 0.2)]
    )


def test_strict_indicators_are_omitted_when_inputs_are_missing(spark, market):
    strict_df = indicators.period_indicators_strict(spark, market).filter(
        "id_empresa = 1 AND year(data_fim) = 2023"
    )
    expected = [
        ("lucro_liquido", 70),
        ("ebit", 100),
        ("margem_ebit", 0.1),
        ("ebitda", 120),
    ]
    assert_rows(strict_df.select("indicator", "valor"), expected)


def test_reconciliation_flags_depreciation_missing_from_view(spark, market):
    reconciliation_df = quality.indicator_reconciliation(spark, market).filter(
        "id_empresa = 1 AND year(data_fim) = 2023"
    )
    assert_rows(
        reconciliation_df.filter("indicator IN ('ebitda', 'roic')").drop(
            "id_empresa", "data_fim"
        ),
        [
            ("ebitda", 120, 120, 100, 120, 4, True),
            ("roic", 0.1, None, None, 0.1, 2, False),
        ],
    )


def test_ttm_growth_is_relative_to_absolute_base_value(run):
    annual_values = zip(range(2019, 2024), (1, 100, 0, 400, 800), (1, -10, 5, 5, 5))
    fact_rows = [
        fact
        for year, revenue, ebit in annual_values
        for fact in make_annual_facts(1, year, receita_liquida=revenue, ebit=ebit)
    ]
    assert_rows(
        run(analysis.ttm_growth, make_store_rows(fact_rows)).drop(
            "id_empresa", "profit_growth"
        ),
        [
            (parse_date("2020-12-31"), None, None, None),
            (END_21, -1, 1.5, None),
            (END_22, None, 0, None),
            (END_23, 1, 0, 1),
        ],
    )


def test_low_roic_quarter_ends_streak_and_ttm_matches_four_quarter_sum(run):
    fact_rows = []
    for year in (2021, 2022, 2023):
        for quarter, end in enumerate(QUARTER_ENDS, 1):
            # TTM EBIT of 40 gives a ROIC of 20% on assets of 132, and 2% on assets of 1320.
            assets = 1320 if (year, quarter) == (2023, 2) else 132
            flows = {"receita_liquida": 100 * quarter, "ebit": 10 * quarter}
            fact_rows += make_metric_facts(
                1, f"{year}-01-01", f"{year}-{end}", ativo_total=assets, **flows
            )
    assert_rows(
        run(analysis.quality_streaks, make_store_rows(fact_rows)),
        [(1, parse_date("2022-03-31"), parse_date("2023-03-31"), 5, 0.2)],
    )
    audit_df = (
        run(quality.ttm_audit, make_store_rows(fact_rows))
        .filter("metric = 'ebit'")
        .drop("id_empresa", "metric")
    )
    assert_rows(
        audit_df.filter("data_fim BETWEEN '2021-09-30' AND '2022-03-31'").drop(
            "data_fim"
        ),
        [(None, None, "neither"), (None, 40, "quarters_only"), (40, 40, "agree")],
    )


def test_common_size_fractions_and_yoy_line_changes(run):
    leap_day = parse_date("2024-02-29")
    prior_end = parse_date("2023-02-28")
    lines = [
        (ASSETS, leap_day, "Ativo Total", 200),
        (LIABILITIES, leap_day, "X", -50),
        (LIABILITIES, prior_end, "X", -100),
    ]
    table_rows = make_store_rows(
        [
            (1, statement, None, *rest)
            for statement, *rest in [*lines, (CASH_FLOW, leap_day, "X", 1)]
        ]
    )
    assert_rows(
        run(analysis.common_size_statements, table_rows).select(
            "valor", "base_valor", "fraction"
        ),
        [(200, 200, 1), (-50, 200, -0.25), (-100, None, None)],
    )
    assert_rows(
        run(analysis.line_changes, table_rows).select(
            "valor", "prior_valor", "abs_change", "rel_change"
        ),
        [
            (200, None, None, None),
            (-50, -100, 50, 0.5),
            (-100, None, None, None),
            (1, None, None, None),
        ],
    )


def test_alignment_prefers_aligned_balance_over_dated_duplicate_and_drops_undated_flows(
    run,
):
    january = parse_date("2022-01-01")
    april = parse_date("2022-04-01")
    lines = [
        (ASSETS, january, 1),
        (ASSETS, None, None),
        (ASSETS, april, 3),
        (INCOME, None, 4),
    ]
    aligned_df = run(
        facts.balance_alignment,
        make_store_rows(
            [
                (1, statement, start, END_22, "X", value)
                for statement, start, value in lines
            ]
        ),
    )
    assert_rows(
        aligned_df.select("data_inicio", "valor", "aligned"),
        [(january, None, True), (april, 3, False)],
    )


def test_higher_priority_label_shadows_dates_of_lower_priority_label(run):
    label = "Aplicações Financeiras"
    lines = [
        (ASSETS, END_21, label, 1),
        (ASSETS, END_22, f"{label}1", None),
        (LIABILITIES, END_22, label, 3),
    ]
    table_rows = make_store_rows(
        [(1, statement, None, *rest) for statement, *rest in lines]
    )
    assert_rows(
        run(indicators.metric_facts, table_rows).select(
            "priority", "data_fim", "kind", "valor"
        ),
        [(2, END_21, "stock", 1), (1, END_22, "stock", None)],
    )
    unmatched_metrics = [
        (1, name, None, 0, 0, 0)
        for name in METRICS_BY_NAME
        if name != "aplicacoes_financeiras"
    ]
    assert_rows(
        run(quality.metric_coverage, table_rows),
        [(1, "aplicacoes_financeiras", 1, 2, 1, 1), *unmatched_metrics],
    )


def test_restatement_applies_only_after_ingestion(run):
    def make_filed_revenue(row_id, year, revenue, filing_year, landing_year):
        _, statement, start, end, label, _ = make_annual_facts(
            1, year, receita_liquida=0
        )[0]
        landed_at = NOON.replace(year=landing_year)
        return (
            row_id,
            row_id,
            landed_at,
            1,
            parse_date(f"{filing_year}-12-31"),
            statement,
            start,
            end,
            None,
            label,
            revenue,
        )

    versions = [
        make_filed_revenue(1, 2021, 90, 2022, 2023),
        make_filed_revenue(2, 2022, 100, 2022, 2023),
        make_filed_revenue(3, 2022, 110, 2023, 2024),
    ]
    point_in_time_df = run(
        indicators.point_in_time_ttm, {tables.FILED_FACTS: versions * 2}
    )
    assert_rows(
        point_in_time_df.select("known_on", "data_fim", "receita_liquida"),
        [(END_23, END_22, 100), (parse_date("2024-12-31"), END_22, 110)],
    )
    impact_df = run(indicators.restatement_impact, {tables.FILED_FACTS: versions})
    assert_rows(impact_df, [(1, END_22, 100, 110, 0, 0, None, None)])


def test_account_rollup_sums_leaves_across_missing_levels_in_latest_batch(run):
    accounts = [
        ("1", 10),
        ("1.01", math.nan),
        ("1.01.01.05", 99),
        ("1.01.01.05", 4),
        ("1.011", 5),
        ("1.02", None),
    ]
    accounts += [("2", 9), ("2.01", 7), (None, 1)]
    filed_rows = [
        make_filed_value(row_id, value, batch=2, code=code)
        for row_id, (code, value) in enumerate(accounts)
    ]
    rollup_df = run(
        quality.account_tree_rollup,
        {tables.FILED_FACTS: [*filed_rows, make_filed_value(20, 2, code="2.02")]},
    )
    assert_rows(
        rollup_df.select("conta", "valor", "n_leaves", "leaf_sum", "adds_up"),
        [("1", 10, 3, 9, True), ("1.01", None, 1, 4, None), ("2", 9, 1, 7, False)],
    )


def test_shared_account_groups_synonyms_and_account_change_flags_drift(run):
    label_usages = [
        (1, "1.1", "A", 2020),
        (1, "1.1", "A", 2021),
        (1, "1.1", "B", 2022),
        (1, "1.1", "B", 2023),
    ]
    label_usages += [
        (2, "1.7", label, year) for label in "BC" for year in (2020, 2021)
    ] + [(1, "1.1", "once", 2020)]
    label_usages += [(1, "1.2", "A", 2023)]
    filed_rows = [
        (
            row_id,
            1,
            NOON,
            company,
            parse_date(f"{year}-12-31"),
            ASSETS,
            None,
            parse_date(f"{year}-12-31"),
            code,
            label,
            1.0,
        )
        for row_id, (company, code, label, year) in enumerate(label_usages)
    ]
    table_rows = {tables.FILED_FACTS: filed_rows * 2}
    assert_rows(
        run(labels.label_synonym_groups, table_rows),
        [(ASSETS, label, "A", 3) for label in "ABC"],
    )
    assert_rows(
        run(quality.suffix_drift, table_rows),
        [(1, ASSETS, "A", END_23, "1.2", END_21, "1.1")],
    )


def test_finds_label_spelling_variants(run):
    # "ativo total" has nine trigrams. A full stop adds one; "totais" loses "tal" and adds "tai" and "ais".
    spellings = ["Ativo Total", "ÁTIVO TOTAL2", "Ativo Total.", "Ativo Totais"]
    fact_rows = [(1, ASSETS, None, END_22, label, 1) for label in spellings] + [
        (2, ASSETS, None, END_22, spellings[3], 1)
    ]
    table_rows = make_store_rows(fact_rows)
    assert_rows(
        run(labels.alias_candidates, table_rows).drop("metric"),
        [("ÁTIVO TOTAL2", 1, 1), ("Ativo Total.", 0.9, 1), ("Ativo Totais", 8 / 11, 2)],
    )
    assert_rows(
        run(labels.similar_labels, table_rows).drop("tipo_relatorio"),
        [
            ("Ativo Total", "ÁTIVO TOTAL2", 1),
            ("Ativo Total", "Ativo Total.", 0.9),
            ("Ativo Total.", "ÁTIVO TOTAL2", 0.9),
        ],
    )


def test_unmapped_label_frequency_threshold_is_half_a_percent(run):
    line_labels = ["Ativo Total"] * 992 + ["Estoques"] * 5 + ["Rare"] * 3 + [None] * 500
    lines = [(line_id, None, label, None) for line_id, label in enumerate(line_labels)]
    assert_rows(
        run(labels.frequent_unmapped_labels, {tables.LINES: lines}), [("Estoques", 5)]
    )


def test_detects_unbalanced_totals_and_unit_errors(run):
    assets_by_year = {2018: 10, 2019: 1000, 2020: 0, 2021: 10, 2022: 999}
    fact_rows = [
        (1, ASSETS, None, parse_date(f"{year}-12-31"), "Ativo Total", value)
        for year, value in assets_by_year.items()
    ]
    fact_rows += [
        (1, LIABILITIES, None, end, "Passivo Total", value)
        for end, value in ((END_21, 11), (END_22, 997.5))
    ]
    balance_check_df = run(quality.balance_check, make_store_rows(fact_rows)).filter(
        "year(data_fim) > 2019"
    )
    assert_rows(
        balance_check_df.select("difference", "verdict"),
        [(None, "incomplete"), (-1, "balanced"), (1.5, "unbalanced")],
    )
    assert_rows(
        run(quality.unit_error_check, make_store_rows(fact_rows)),
        [(1, parse_date("2019-12-31"), 1000, 10, 10, "high")],
    )


def test_store_integrity_audit_reports_every_violation_type(run):
    table_rows = {
        tables.COMPANIES: [(1, None, None, None, None)],
        tables.REPORTS: [
            (report_id, 1, None, END_22, ASSETS, None) for report_id in (1, 2)
        ]
        + [(3, 9, None, END_22, None, None)],
        tables.LINES: [
            (10, 1, "X", 1.0),
            (11, 1, "X", math.inf),
            (12, 2, None, 1.0),
            (13, 7, "X", 1.0),
        ],
    }
    report_violations = [
        ("report_repeated", 2, 1),
        *[
            (f"report_no_{missing}", 3, None)
            for missing in ("company", "title", "lines")
        ],
    ]
    line_violations = [
        (f"line_no_{missing}", line_id, None)
        for missing, line_id in (("value", 11), ("label", 12), ("report", 13))
    ]
    assert_rows(
        run(quality.store_integrity_audit, table_rows),
        [*report_violations, ("line_repeated", 11, 10), *line_violations],
    )


def test_filing_gaps_and_ttm_follow_fiscal_year_starting_in_july(run):
    periods = [
        ("2021-07-01", "2021-09-30", 20),
        ("2021-07-01", "2022-06-30", 100),
        ("2022-07-01", "2022-09-30", 35),
    ]
    fact_rows = [
        fact
        for start, end, revenue in periods
        for fact in make_metric_facts(1, start, end, receita_liquida=revenue)
    ]
    table_rows = make_store_rows(
        fact_rows
        + make_metric_facts(
            2, "2022-01-01", "2022-03-31", receita_liquida=1, ativo_total=9
        )
    )
    assert_rows(
        run(quality.fiscal_calendars, table_rows),
        [(1, 1, 7, False), (2, 0, None, None)],
    )
    assert_rows(
        run(quality.filing_gaps, table_rows),
        [(1, INCOME, parse_date("2021-10-01"), parse_date("2022-03-31"), 2)],
    )
    ttm_df = run(indicators.ttm_indicators_any_calendar, table_rows)
    assert_rows(
        ttm_df.select("data_fim", "fiscal_year_start", "receita_liquida"),
        [
            (parse_date("2022-06-30"), parse_date("2021-07-01"), 100),
            (parse_date("2022-09-30"), parse_date("2022-07-01"), 100 - 20 + 35),
            (parse_date("2022-03-31"), None, 0),
        ],
    )


def test_lineage_reports_source_line_or_missing_input_for_each_term(run):
    june = parse_date("2023-06-30")
    fact_rows = make_annual_facts(1, 2022, receita_liquida=90) + make_metric_facts(
        1, "2023-04-01", str(june), receita_liquida=7, ativo_total=5
    )
    lineage_df = run(indicators.indicator_lineage, make_store_rows(fact_rows))
    assert collect_sorted(lineage_df.groupBy("data_fim").count()) == [(june, 26)]
    matched_df = lineage_df.filter("id_dado IS NOT NULL")
    assert_rows(
        matched_df.select(
            "term", "id_dado", "source_start", "source_end", "valor", "fallback"
        ),
        [
            ("A", 1, parse_date("2022-01-01"), END_22, 90, False),
            ("C", 2, parse_date("2023-04-01"), june, 7, True),
            ("balance", 3, None, june, 5, False),
        ],
    )


def test_query_plan_size_does_not_grow_with_custom_metric_count(run):
    fact_rows = make_annual_facts(1, 2022, receita_liquida=80) + make_annual_facts(
        1, 2023, receita_liquida=90, ativo_total=1
    )
    fact_rows += [(1, ASSETS, None, END_23, f"Conta {i}", i) for i in range(2000)]
    metric_definitions = [
        (i, f"m{i}", ASSETS, [None, f"Conta {i}"], True) for i in range(2000)
    ]
    metric_definitions += [
        (2000, "m0", INCOME, list(REVENUE.labels), False),
        (2001, "ativo_total", ASSETS, ["Conta 7"], True),
    ]
    plan_sizes = []
    for registry in (metric_definitions[:2], metric_definitions):
        values_df = run(
            indicators.custom_metric_values,
            make_store_rows(fact_rows) | {tables.CUSTOM_METRICS: registry},
        )
        plan_sizes.append(
            values_df._jdf.queryExecution().optimizedPlan().toString().count("#")
        )
    assert plan_sizes[0] == plan_sizes[1] and values_df.count() == 2 * 2014
    expected = {f"m{i}": i for i in range(2000)} | {
        "m0": 90,
        "ativo_total": 7,
        "receita_liquida": 90,
    }
    assert (
        dict(collect_sorted(values_df.filter("valor IS NOT NULL"), "metric", "valor"))
        == expected
    )


def test_catalogue_diff_and_transitive_grouping_by_shared_name(run):
    catalogue_rows = [
        (1, "A", 1, "Alfa"),
        (2, "A", 2, "Beta"),
        (3, "C", 3, "Beta"),
        (4, "Alfa", 4, ""),
        (5, "E", 5, ""),
    ]
    listing_rows = [
        (1, "A", "Alfa"),
        (1, "Z", "later"),
        (2, "A", "Gama"),
        (3, "C", "Beta"),
        (4, "Alfa", ""),
        (6, "F", "New"),
    ]
    table_rows = {
        tables.CATALOGUE: [(*row, None) for row in catalogue_rows],
        tables.LISTING_PAGES: [make_listing_snapshot(1, listing_rows)],
    }
    assert_rows(
        run(companies.catalogue_changes, table_rows),
        [
            (2, "changed", "A", "A", "Beta", "Gama"),
            (4, "changed", "Alfa", "Alfa", "", None),
            (5, "removed", "E", None, "", None),
            (6, "added", None, "F", None, "New"),
        ],
    )
    expected_groups = [(1, 1, 3), (2, 1, 3), (3, 1, 3), (4, 4, 1), (5, 5, 1)]
    assert_rows(run(companies.company_identity_groups, table_rows), expected_groups)
