-- Every stored line beside its report, repeats included.
SELECT * REPLACE (if(isfinite(valor), valor, NULL) AS valor) FROM dados_relatorio JOIN relatorio USING (id_relatorio)
