-- Each institution's final ombudsman score against its previous period of the same type.
WITH s AS ({{silver_ombudsman}})
SELECT ano, periodo, tipo_periodo, instituicao_financeira, nota_final,
  lag(ano) OVER w AS ano_anterior, lag(periodo) OVER w AS periodo_anterior, lag(nota_final) OVER w AS nota_anterior,
  nota_final - lag(nota_final) OVER w AS variacao
FROM s WHERE ano IS NOT NULL AND periodo IS NOT NULL
WINDOW w AS (PARTITION BY instituicao_financeira, tipo_periodo ORDER BY ano, periodo)
