-- Five leading irregularities of the latest quarter present.
WITH t AS ({{top_irregularities_per_quarter}}),
last AS (SELECT ano, trimestre FROM t WHERE ano IS NOT NULL AND trimestre IS NOT NULL
         ORDER BY ano DESC, trimestre DESC LIMIT 1)
SELECT t.* FROM t JOIN last ON t.ano = last.ano AND t.trimestre = last.trimestre WHERE rank_periodo <= 5
