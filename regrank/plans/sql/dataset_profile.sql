-- One-row profile of the typed bank irregularities.
WITH s AS ({{silver_bank_irregularities}})
SELECT count(*) AS linhas, count(DISTINCT instituicao_financeira) AS instituicoes,
  count(DISTINCT irregularidade) AS irregularidades,
  count(DISTINCT (ano, trimestre)) FILTER (WHERE ano IS NOT NULL AND trimestre IS NOT NULL) AS periodos,
  min(ano) AS ano_min, max(ano) AS ano_max, CAST(sum(qtd_procedentes) AS BIGINT) AS total_procedentes
FROM s
