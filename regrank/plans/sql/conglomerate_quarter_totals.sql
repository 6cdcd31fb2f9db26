-- Complaint totals per conglomerate and quarter.
WITH s AS ({{silver_conglomerate_complaints}})
SELECT conglomerado, ano, trimestre, count(DISTINCT instituicao_financeira) AS membros,
  CAST(sum(qtd_total_respondidas) AS BIGINT) AS total_respondidas, CAST(sum(qtd_procedentes) AS BIGINT) AS total_procedentes,
  CAST(sum(qtd_analisadas) AS BIGINT) AS total_analisadas,
  CAST(CAST((2 * CAST(sum(indice * 100) AS HUGEINT) + count(indice)) // (2 * count(indice)) AS DECIMAL(38,0)) / 100 AS DECIMAL(11,2)) AS indice_medio
FROM s GROUP BY conglomerado, ano, trimestre
