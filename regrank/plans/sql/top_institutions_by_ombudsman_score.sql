-- Fifteen institutions with the highest mean final ombudsman score.
WITH s AS ({{silver_ombudsman}}),
g AS (SELECT instituicao_financeira, sum(nota_final) AS sn, count(nota_final) AS n, count(*) AS periodos
      FROM s GROUP BY instituicao_financeira HAVING count(nota_final) > 0)
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY CAST(sn AS DECIMAL(38,10)) / n DESC, instituicao_financeira NULLS FIRST) AS INTEGER) AS posicao,
    instituicao_financeira,
    CAST(CAST((2 * CAST(sn * 1000000 AS HUGEINT) + 10000 * n) // (20000 * n) AS DECIMAL(38,0)) / 100 AS DECIMAL(14,2)) AS nota_media,
    periodos FROM g) t
WHERE posicao <= 15
