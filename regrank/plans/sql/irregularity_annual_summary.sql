-- Annual bank irregularity summary per category.
WITH s AS ({{silver_bank_irregularities}})
SELECT ano, categoria, count(DISTINCT instituicao_financeira) AS qtd_instituicoes,
  count(DISTINCT irregularidade) AS qtd_tipos_irregularidade,
  CAST(sum(qtd_procedentes) AS BIGINT) AS total_procedentes, CAST(sum(qtd_total) AS BIGINT) AS total_reclamacoes
FROM s GROUP BY ano, categoria
