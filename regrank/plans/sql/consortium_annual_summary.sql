-- Annual consortium complaint summary.
WITH s AS ({{silver_consortium_complaints}})
SELECT ano, count(DISTINCT administradora) AS qtd_administradoras, CAST(sum(qtd_total_reclamacoes) AS BIGINT) AS total_reclamacoes,
  CAST(CAST((2 * CAST(sum(indice * 100) AS HUGEINT) + count(indice)) // (2 * count(indice)) AS DECIMAL(38,0)) / 100 AS DECIMAL(11,2)) AS indice_medio,
  CAST(sum(qtd_clientes_consorciados) AS BIGINT) AS total_clientes,
  CAST(sum(qtd_reclamacoes_procedentes) AS BIGINT) AS total_procedentes,
  CAST(sum(qtd_reclamacoes_nao_reguladas) AS BIGINT) AS total_nao_reguladas
FROM s GROUP BY ano
