-- Annual bank complaint summary per category bucket.
WITH s AS ({{silver_bank_complaints}})
SELECT ano, (CASE WHEN starts_with((categoria), 'Top') OR ((true) AND starts_with((categoria), 'Mais de quatro')) THEN 'Top' ELSE 'Demais' END) AS categoria, count(DISTINCT instituicao_financeira) AS qtd_instituicoes,
  CAST(sum(coalesce(qtd_total_reclamacoes, qtd_total_reclamacoes_respondidas)) AS BIGINT) AS total_reclamacoes,
  CAST(CAST((2 * CAST(sum(indice * 100) AS HUGEINT) + count(indice)) // (2 * count(indice)) AS DECIMAL(38,0)) / 100 AS DECIMAL(11,2)) AS indice_medio,
  CAST(sum(qtd_total_clientes_ccs_scr) AS BIGINT) AS total_clientes
FROM s GROUP BY 1, 2
