-- Reported bank irregularities absent from the same year's quarterly catalogue.
WITH s AS ({{silver_bank_irregularities}}),
raw AS (SELECT *, (CAST(NULLIF(regexp_extract((trimestre), '(\d+)', 1), '') AS BIGINT)) AS tnum FROM irregularity_catalog_rows),
c AS (SELECT CAST(trim(ano, ' ') AS INTEGER) AS ano, trim(irregularidade, ' ') AS irregularidade
      FROM (SELECT *, row_number() OVER (PARTITION BY ano, tnum, tipo, irregularidade
              ORDER BY CAST(_data_carga AS TIMESTAMP) DESC, _arquivo_origem DESC) AS rn FROM raw) x
      WHERE rn = 1 AND tnum IS NOT NULL AND trim(irregularidade, ' ') <> '')
SELECT s.ano, s.irregularidade, count(*) AS linhas, count(DISTINCT s.instituicao_financeira) AS qtd_instituicoes,
  CAST(sum(s.qtd_procedentes) AS BIGINT) AS total_procedentes
FROM s WHERE NOT EXISTS (SELECT 1 FROM c WHERE c.ano = s.ano AND c.irregularidade = s.irregularidade)
GROUP BY 1, 2
