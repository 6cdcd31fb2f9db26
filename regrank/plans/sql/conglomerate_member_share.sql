-- Conglomerate members by upheld complaints, with their share of the conglomerate's quarter.
WITH s AS ({{silver_conglomerate_complaints}}),
t AS (SELECT *, sum(qtd_procedentes) OVER (PARTITION BY conglomerado, ano, trimestre) AS total_conglomerado FROM s)
SELECT conglomerado, ano, trimestre, instituicao_financeira, cnpj_if, qtd_procedentes,
  CAST(total_conglomerado AS BIGINT) AS total_conglomerado,
  CASE WHEN total_conglomerado > 0 THEN CAST(CAST((2 * CAST(qtd_procedentes AS HUGEINT) * 10000 + total_conglomerado)
    // (2 * total_conglomerado) AS DECIMAL(38,0)) / 100 AS DECIMAL(7,2)) END AS participacao,
  CAST(row_number() OVER (PARTITION BY conglomerado, ano, trimestre ORDER BY qtd_procedentes DESC NULLS LAST,
    instituicao_financeira NULLS FIRST, cnpj_if NULLS FIRST) AS INTEGER) AS ranking_membro
FROM t
