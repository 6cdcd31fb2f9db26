-- Top ten of the complaint ranking in the latest quarter present.
WITH r AS ({{complaint_ranking}}),
last AS (SELECT ano, trimestre FROM r WHERE ano IS NOT NULL AND trimestre IS NOT NULL
         ORDER BY ano DESC, trimestre DESC LIMIT 1)
SELECT r.ano, r.trimestre, instituicao_financeira, qtd_reclamacoes, indice, taxa_reclamacoes_por_milhao, ranking_periodo
FROM r JOIN last ON r.ano = last.ano AND r.trimestre = last.trimestre
WHERE ranking_periodo <= 10
