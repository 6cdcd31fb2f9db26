-- Fifteen institutions with most upheld irregularity complaints in the latest quarter.
WITH e AS ({{institution_irregularity_evolution}}),
last AS (SELECT ano, trimestre FROM e WHERE ano IS NOT NULL AND trimestre IS NOT NULL
         ORDER BY ano DESC, trimestre DESC LIMIT 1)
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY total_procedentes DESC NULLS LAST, instituicao_financeira NULLS FIRST) AS INTEGER) AS posicao,
    e.ano, e.trimestre, instituicao_financeira, total_procedentes, qtd_tipos_irregularidade
  FROM e JOIN last ON e.ano = last.ano AND e.trimestre = last.trimestre) t
WHERE posicao <= 15
