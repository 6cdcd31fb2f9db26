-- Consecutive-quarter runs of each institution's irregularity types.
WITH s AS ({{silver_bank_irregularities}}),
q AS (SELECT instituicao_financeira, irregularidade, ano * 4 + trimestre - 1 AS idx, sum(qtd_procedentes) AS p
      FROM s WHERE ano IS NOT NULL AND trimestre IS NOT NULL AND instituicao_financeira IS NOT NULL
        AND irregularidade IS NOT NULL
      GROUP BY instituicao_financeira, irregularidade, ano, trimestre),
i AS (SELECT *, idx - row_number() OVER (PARTITION BY instituicao_financeira, irregularidade ORDER BY idx) AS run FROM q),
r AS (SELECT instituicao_financeira, irregularidade, min(idx) AS a, max(idx) AS b, count(*) AS trimestres,
        CAST(sum(p) AS BIGINT) AS total_procedentes
      FROM i GROUP BY instituicao_financeira, irregularidade, run)
SELECT instituicao_financeira, irregularidade, CAST(a // 4 AS VARCHAR) || 'T' || CAST(a % 4 + 1 AS VARCHAR) AS inicio,
  CAST(b // 4 AS VARCHAR) || 'T' || CAST(b % 4 + 1 AS VARCHAR) AS fim, trimestres, total_procedentes
FROM r
