-- Annual ombudsman summary per category bucket.
WITH s AS ({{silver_ombudsman}})
SELECT ano, (CASE WHEN starts_with((categoria), 'Top') OR ((false) AND starts_with((categoria), 'Mais de quatro')) THEN 'Top' ELSE 'Demais' END) AS categoria, count(DISTINCT instituicao_financeira) AS qtd_instituicoes,
  CAST(CAST((2 * CAST(sum(nota_final * 1000000) AS HUGEINT) + 10000 * count(nota_final)) // (20000 * count(nota_final)) AS DECIMAL(38,0)) / 100 AS DECIMAL(7,2)) AS nota_final_media,
  CAST(CAST((2 * CAST(sum(nota_prazo * 1000000) AS HUGEINT) + 10000 * count(nota_prazo)) // (20000 * count(nota_prazo)) AS DECIMAL(38,0)) / 100 AS DECIMAL(7,2)) AS nota_prazo_media,
  CAST(CAST((2 * CAST(sum(nota_qualidade * 1000000) AS HUGEINT) + 10000 * count(nota_qualidade)) // (20000 * count(nota_qualidade)) AS DECIMAL(38,0)) / 100 AS DECIMAL(7,2)) AS nota_qualidade_media,
  CAST(CAST((2 * CAST(sum(tempo_medio_respostas * 1000000) AS HUGEINT) + 10000 * count(tempo_medio_respostas)) // (20000 * count(tempo_medio_respostas)) AS DECIMAL(38,0)) / 100 AS DECIMAL(7,2)) AS tempo_medio_respostas,
  CAST(sum(num_respostas_fornecidas) AS BIGINT) AS total_respostas,
  CAST(sum(num_respostas_atrasadas) AS BIGINT) AS total_respostas_atrasadas,
  CAST(sum(qtd_reclamacoes_encerradas) AS BIGINT) AS total_reclamacoes_encerradas,
  count(*) FILTER (WHERE adesao_consumidor_gov = 'SIM') AS qtd_adesao_consumidor_gov
FROM s GROUP BY 1, 2
