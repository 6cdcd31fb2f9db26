-- Banks and consortia per year, with complaints per million customer-periods.
WITH b AS ({{complaint_ranking}}), c AS ({{consortium_ranking}}),
u AS (
  SELECT 'Bancos e Financeiras' AS fonte, ano, 'Trimestral' AS periodicidade,
    count(DISTINCT instituicao_financeira) AS qtd_instituicoes, CAST(sum(qtd_reclamacoes) AS BIGINT) AS total_reclamacoes,
    CAST(CAST((2 * CAST(sum(indice * 100) AS HUGEINT) + count(indice)) // (2 * count(indice)) AS DECIMAL(38,0)) / 100 AS DECIMAL(11,2)) AS indice_medio,
    CAST(sum(qtd_total_clientes_ccs_scr) AS BIGINT) AS total_clientes
  FROM b GROUP BY ano
  UNION ALL
  SELECT 'Consórcios', ano, 'Semestral', count(DISTINCT administradora), CAST(sum(qtd_total_reclamacoes) AS BIGINT),
    CAST(CAST((2 * CAST(sum(indice * 100) AS HUGEINT) + count(indice)) // (2 * count(indice)) AS DECIMAL(38,0)) / 100 AS DECIMAL(11,2)),
    CAST(sum(qtd_clientes_consorciados) AS BIGINT)
  FROM c GROUP BY ano)
SELECT *, CAST((CASE WHEN (total_clientes) > 0 THEN CAST((2 * CAST((total_reclamacoes) AS HUGEINT) * 100000000 + (total_clientes)) // (2 * (total_clientes)) AS DECIMAL(27,0)) / 100 END) AS DECIMAL(31,2)) AS taxa_por_milhao FROM u
