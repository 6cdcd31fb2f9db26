-- Each institution's rate per million against its previous quarter present.
WITH r AS ({{complaint_ranking}})
SELECT ano, trimestre, instituicao_financeira, qtd_reclamacoes, taxa_reclamacoes_por_milhao,
  lag(ano) OVER w AS ano_anterior, lag(trimestre) OVER w AS trimestre_anterior,
  lag(taxa_reclamacoes_por_milhao) OVER w AS taxa_anterior,
  taxa_reclamacoes_por_milhao - lag(taxa_reclamacoes_por_milhao) OVER w AS variacao
FROM r WHERE ano IS NOT NULL AND trimestre IS NOT NULL
WINDOW w AS (PARTITION BY instituicao_financeira ORDER BY ano, trimestre)
