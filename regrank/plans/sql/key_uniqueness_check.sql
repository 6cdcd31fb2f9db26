-- Rows against distinct complete business keys of the typed bank complaints.
WITH s AS ({{silver_bank_complaints}})
SELECT count(*) AS total_registros,
  count(DISTINCT (ano, trimestre, instituicao_financeira)) FILTER (
    WHERE ano IS NOT NULL AND trimestre IS NOT NULL AND instituicao_financeira IS NOT NULL) AS chaves_unicas
FROM s
