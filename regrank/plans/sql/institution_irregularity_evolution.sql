-- Quarterly irregularity totals per institution.
WITH s AS ({{silver_bank_irregularities}})
SELECT instituicao_financeira, ano, trimestre, CAST(sum(qtd_procedentes) AS BIGINT) AS total_procedentes,
  CAST(sum(qtd_total) AS BIGINT) AS total_reclamacoes, count(DISTINCT irregularidade) AS qtd_tipos_irregularidade
FROM s GROUP BY instituicao_financeira, ano, trimestre
