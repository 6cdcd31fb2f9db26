-- Irregularity types entering or leaving the catalogue between consecutive years present.
WITH c AS ({{silver_irregularity_catalog}}),
p AS (SELECT DISTINCT ano, irregularidade FROM c WHERE ano IS NOT NULL AND irregularidade IS NOT NULL),
y AS (SELECT ano, lag(ano) OVER (ORDER BY ano) AS ano_anterior FROM (SELECT DISTINCT ano FROM p) d)
SELECT p.ano, y.ano_anterior, p.irregularidade, 'incluida' AS mudanca
FROM p JOIN y ON p.ano = y.ano
WHERE y.ano_anterior IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM p q WHERE q.ano = y.ano_anterior AND q.irregularidade = p.irregularidade)
UNION ALL
SELECT y.ano, y.ano_anterior, q.irregularidade, 'excluida'
FROM y JOIN p q ON q.ano = y.ano_anterior
WHERE NOT EXISTS (SELECT 1 FROM p WHERE p.ano = y.ano AND p.irregularidade = q.irregularidade)
