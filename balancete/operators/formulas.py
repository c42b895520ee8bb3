"""Formulas shared by the three indicator variants, as SQL expressions over the 14 standard metrics."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

_GROSS_DEBT = (
    "total_emprestimos_e_financiamentos + total_emprestimos_e_financiamentos_lp"
)
_LESS_LIQUID_ASSETS = "- caixa_e_equivalentes - aplicacoes_financeiras"

Ratio = tuple[str, str]


@dataclass(frozen=True)
class FormulaConventions:
    """Settings that apply to every formula.

    ``after_tax`` is the fraction of operating income left after the 34% corporate tax. Division by zero returns
    null, or infinity or NaN (as in IEEE 754) when ``ieee_division`` is set.
    """

    after_tax: float = 0.66
    ieee_division: bool = False

    def divide(self, numerator: str, denominator: str) -> str:
        """Return SQL for a ratio under these conventions."""
        quotient = f"try_divide({numerator}, {denominator})"
        if self.ieee_division:
            return (
                f"if({denominator} = 0, ({numerator}) * double('Infinity'), {quotient})"
            )
        return quotient

    def ratios(self, formulas: dict[str, Ratio]) -> dict[str, str]:
        """Return SQL for each named (numerator, denominator) pair."""
        return {name: self.divide(*ratio) for name, ratio in formulas.items()}

    def net_of_tax(self, amount: str) -> str:
        """Return SQL for operating income after tax."""
        return f"{amount} * double({float(self.after_tax)!r})"


DEFAULT_CONVENTIONS = FormulaConventions()


def invested_capital_sql(current_liabilities: str, short_term_debt: str) -> str:
    """Return SQL for total assets less liquid assets and non-interest-bearing current liabilities."""
    return (
        f"ativo_total - {current_liabilities} + {short_term_debt} {_LESS_LIQUID_ASSETS}"
    )


def with_derived_amounts(
    metrics: DataFrame, conventions: FormulaConventions
) -> DataFrame:
    """Add the intermediate amounts used to compute the ratios. Null inputs propagate to the result."""
    return metrics.selectExpr(
        "*",
        f"{invested_capital_sql('passivo_circulante', 'total_emprestimos_e_financiamentos')} AS capital_investido",
        "ebit + deprec AS ebitda",
        f"{_GROSS_DEBT} AS divida_bruta",
        f"{_GROSS_DEBT} {_LESS_LIQUID_ASSETS} AS divida_liquida",
        "patrimonio_liquido - participacao_nao_controladora_acionistas AS own_equity",
        "lucro_liquido + participacao_nao_controladora AS group_profit",
        f"{conventions.net_of_tax('ebit')} AS ebit_after_tax",
    )
