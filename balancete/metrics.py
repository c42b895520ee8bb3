"""The metric registry, which maps financial statement line items to indicator inputs."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import astuple, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import inline

from balancete.functions.documents import typed_literal
from balancete.operators.relational import latest_per_key
from balancete.statements import ASSETS, CASH_FLOW, INCOME, LIABILITIES

FLOW = "flow"
STOCK = "stock"

# A line item, identified by (statement title, account label).
Line = tuple[str, str]


@dataclass(frozen=True)
class Metric:
    """A named ``flow`` (over a period) or ``stock`` (point-in-time) metric, with account labels in priority order."""

    name: str
    kind: str
    statement: str
    labels: tuple[str | None, ...]

    @property
    def lines(self) -> dict[int, Line]:
        """Source line items keyed by 1-based priority. Null labels are skipped without renumbering the rest."""
        return {
            priority: (self.statement, label)
            for priority, label in enumerate(self.labels, 1)
            if label is not None
        }


Registry = tuple[Metric, ...]

# Account labels as filed. A numeric suffix selects a later occurrence of a label that repeats within its statement.
STANDARD_METRICS: Registry = (
    Metric(
        "receita_liquida", FLOW, INCOME, ("Receita de Venda de Bens e/ou Serviços",)
    ),
    Metric(
        "ebit",
        FLOW,
        INCOME,
        ("Resultado Antes do Resultado Financeiro e dos Tributos",),
    ),
    Metric(
        "resultado_liquido",
        FLOW,
        INCOME,
        ("Resultado Líquido das Operações Continuadas",),
    ),
    Metric(
        "participacao_nao_controladora",
        FLOW,
        INCOME,
        ("Atribuído a Sócios Não Controladores",),
    ),
    Metric(
        "lucro_liquido", FLOW, INCOME, ("Atribuído a Sócios da Empresa Controladora",)
    ),
    Metric(
        "deprec",
        FLOW,
        CASH_FLOW,
        (
            "Depreciação, Amortização e Exaustão",
            "Depreciação e amortização",
            "Depreciação, depleção e amortização",
        ),
    ),
    Metric("ativo_total", STOCK, ASSETS, ("Ativo Total",)),
    Metric("passivo_circulante", STOCK, LIABILITIES, ("Passivo Circulante",)),
    Metric(
        "total_emprestimos_e_financiamentos",
        STOCK,
        LIABILITIES,
        ("Empréstimos e Financiamentos",),
    ),
    Metric("caixa_e_equivalentes", STOCK, ASSETS, ("Caixa e Equivalentes de Caixa",)),
    Metric(
        "aplicacoes_financeiras",
        STOCK,
        ASSETS,
        ("Aplicações Financeiras1", "Aplicações Financeiras"),
    ),
    Metric(
        "patrimonio_liquido", STOCK, LIABILITIES, ("Patrimônio Líquido Consolidado",)
    ),
    Metric(
        "participacao_nao_controladora_acionistas",
        STOCK,
        LIABILITIES,
        ("Participação dos Acionistas Não Controladores",),
    ),
    Metric(
        "total_emprestimos_e_financiamentos_lp",
        STOCK,
        LIABILITIES,
        ("Empréstimos e Financiamentos3",),
    ),
)

METRIC_NAMES = tuple(metric.name for metric in STANDARD_METRICS)
METRICS_BY_NAME = dict(zip(METRIC_NAMES, STANDARD_METRICS))
FLOW_METRICS: Registry = tuple(
    metric for metric in STANDARD_METRICS if metric.kind == FLOW
)

REVENUE = METRICS_BY_NAME["receita_liquida"]
TOTAL_ASSETS = METRICS_BY_NAME["ativo_total"]
INVESTMENTS = METRICS_BY_NAME["aplicacoes_financeiras"]

# Not an indicator input; used only to check that a balance sheet balances.
TOTAL_LIABILITIES_AND_EQUITY = Metric(
    "passivo_total", STOCK, LIABILITIES, ("Passivo Total",)
)


def get_metric_labels(metrics: Registry) -> list[str]:
    """Return the sorted, distinct account labels used by the metrics."""
    return sorted(
        {label for metric in metrics for label in metric.labels if label is not None}
    )


def extend(metrics: Registry, new_metrics: Iterable[Metric]) -> Registry:
    """Return the registry with ``new_metrics`` added, replacing any existing metric with the same name."""
    return tuple({metric.name: metric for metric in (*metrics, *new_metrics)}.values())


def build_registry_table(
    spark: SparkSession, definitions: DataFrame | None = None
) -> DataFrame:
    """Return the standard metrics as a DataFrame of ``metric``, ``kind``, ``tipo_relatorio`` and ``descricoes``.

    If ``definitions`` is given, the latest definition of each user-defined metric is upserted by name.
    """
    columns = ["metric", "kind", "tipo_relatorio", "descricoes"]
    metrics_literal = typed_literal(
        [dict(zip(columns, astuple(metric))) for metric in STANDARD_METRICS],
        "array<struct<metric: string, kind: string, tipo_relatorio: string, descricoes: array<string>>>",
    )
    standard = spark.range(1, numPartitions=1).select(inline(metrics_literal))
    if definitions is None:
        return standard
    kind_sql = f"if(ajustada, '{STOCK}', '{FLOW}') AS kind"
    custom = definitions.selectExpr(
        "nome_metrica AS metric",
        kind_sql,
        "tipo_relatorio",
        "descricoes",
        "definition_id",
    )
    return latest_per_key(
        custom.unionByName(standard, allowMissingColumns=True),
        ["metric"],
        ["definition_id"],
    ).select(columns)
