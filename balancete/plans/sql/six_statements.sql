-- The statements that are ingested, and whether each is a balance sheet.
SELECT * FROM (VALUES
    ('Balanço Patrimonial Ativo', true),
    ('Balanço Patrimonial Passivo', true),
    ('Demonstração do Resultado', false),
    ('Demonstração do Resultado Abrangente', false),
    ('Demonstração do Fluxo de Caixa', false),
    ('Demonstração de Valor Adicionado', false)
) AS statements(title, is_balance)
