-- NULLs produced by typing in key columns of the typed bank complaints.
WITH s AS ({{silver_bank_complaints}})
SELECT count(*) FILTER (WHERE qtd_clientes_ccs IS NULL) AS ccs_nulls, count(*) FILTER (WHERE qtd_clientes_scr IS NULL) AS scr_nulls,
  count(*) FILTER (WHERE qtd_clientes_fgc IS NULL) AS fgc_nulls, count(*) FILTER (WHERE cnpj_if IS NULL) AS cnpj_nulls,
  count(*) FILTER (WHERE indice IS NULL) AS indice_nulls
FROM s
