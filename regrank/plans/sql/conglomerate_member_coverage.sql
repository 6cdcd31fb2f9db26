-- Members without complaint rows, and conglomerates without member rows, per quarter.
WITH m AS ({{silver_conglomerate_complaints}}), b AS ({{silver_bank_complaints}}),
r AS (SELECT DISTINCT ano, trimestre, instituicao_financeira FROM b),
k AS (SELECT DISTINCT conglomerado, ano, trimestre, instituicao_financeira FROM m),
cov AS (SELECT DISTINCT ano, trimestre FROM m),
g AS (SELECT DISTINCT conglomerado, ano, trimestre FROM m)
SELECT 'membro_sem_ranking' AS situacao, k.conglomerado, k.ano, k.trimestre, k.instituicao_financeira
FROM k WHERE NOT EXISTS (SELECT 1 FROM r WHERE r.ano = k.ano AND r.trimestre = k.trimestre
                           AND r.instituicao_financeira = k.instituicao_financeira)
UNION ALL
SELECT 'conglomerado_sem_membros', r.instituicao_financeira, r.ano, r.trimestre, CAST(NULL AS VARCHAR)
FROM r WHERE contains(r.instituicao_financeira, ' (conglomerado)')
  AND EXISTS (SELECT 1 FROM cov WHERE cov.ano = r.ano AND cov.trimestre = r.trimestre)
  AND NOT EXISTS (SELECT 1 FROM g WHERE g.ano = r.ano AND g.trimestre = r.trimestre
                    AND g.conglomerado = r.instituicao_financeira)
