"""Financial statement types and the keys used to store their facts.

Titles, labels and column names are in Portuguese to match the data; code identifiers are in English.
"""

# Statement titles, exactly as the regulator publishes them.
ASSETS = "Balanço Patrimonial Ativo"
LIABILITIES = "Balanço Patrimonial Passivo"
INCOME = "Demonstração do Resultado"
COMPREHENSIVE_INCOME = "Demonstração do Resultado Abrangente"
CASH_FLOW = "Demonstração do Fluxo de Caixa"
VALUE_ADDED = "Demonstração de Valor Adicionado"

BALANCE_SHEETS = (ASSETS, LIABILITIES)
STATEMENTS = (ASSETS, LIABILITIES, INCOME, COMPREHENSIVE_INCOME, CASH_FLOW, VALUE_ADDED)

# Filing types.
QUARTERLY = "ITR"
ANNUAL = "DFP"

# Balance sheets have no period start date, so these keys are always compared with null-safe equality.
PERIOD_KEY = ("id_empresa", "data_inicio", "data_fim")
REPORT_KEY = ("id_empresa", "tipo_relatorio", "data_inicio", "data_fim")
FACT_KEY = (*REPORT_KEY, "descricao")

FILING_KEY = ("id_empresa", "filing_date")

# A company reuses a statement's labels across periods.
COMPANY_STATEMENT_KEY = ("id_empresa", "tipo_relatorio")

# Sort orders for ranking the filed versions of a fact; the highest value takes precedence.
ARRIVAL_ORDER = ("batch_id", "filing_date", "fact_id")
FILING_ORDER = ("filing_date", "batch_id", "fact_id")
