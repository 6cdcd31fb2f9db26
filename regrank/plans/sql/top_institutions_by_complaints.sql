-- Fifteen institutions with most complaints over all quarters.
WITH r AS ({{complaint_ranking}}),
g AS (SELECT instituicao_financeira, CAST(sum(qtd_reclamacoes) AS BIGINT) AS total_reclamacoes,
        count(DISTINCT (ano, trimestre)) FILTER (WHERE ano IS NOT NULL AND trimestre IS NOT NULL) AS trimestres
      FROM r GROUP BY instituicao_financeira)
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY total_reclamacoes DESC NULLS LAST, instituicao_financeira NULLS FIRST) AS INTEGER) AS posicao,
    instituicao_financeira, total_reclamacoes, trimestres FROM g) t
WHERE posicao <= 15
