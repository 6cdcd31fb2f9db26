-- Annual consortium irregularity summary.
WITH s AS ({{silver_consortium_irregularities}})
SELECT ano, count(DISTINCT administradora) AS qtd_administradoras, count(DISTINCT irregularidade) AS qtd_tipos_irregularidade,
  CAST(sum(qtd_procedentes) AS BIGINT) AS total_procedentes, CAST(sum(qtd_total) AS BIGINT) AS total_reclamacoes
FROM s GROUP BY ano
