-- Each administrator's complaints per million members against its previous half-year present.
WITH r AS ({{consortium_ranking}})
SELECT ano, semestre, administradora, qtd_total_reclamacoes, taxa_reclamacoes_por_milhao,
  lag(ano) OVER w AS ano_anterior, lag(semestre) OVER w AS semestre_anterior,
  lag(taxa_reclamacoes_por_milhao) OVER w AS taxa_anterior,
  taxa_reclamacoes_por_milhao - lag(taxa_reclamacoes_por_milhao) OVER w AS variacao
FROM r WHERE ano IS NOT NULL AND semestre IS NOT NULL
WINDOW w AS (PARTITION BY administradora ORDER BY ano, semestre)
