-- Consecutive half-year runs of each administrator's irregularity types.
WITH s AS ({{silver_consortium_irregularities}}),
q AS (SELECT administradora, irregularidade, ano * 2 + semestre - 1 AS idx, sum(qtd_procedentes) AS p
      FROM s WHERE ano IS NOT NULL AND semestre IS NOT NULL AND administradora IS NOT NULL
        AND irregularidade IS NOT NULL
      GROUP BY administradora, irregularidade, ano, semestre),
i AS (SELECT *, idx - row_number() OVER (PARTITION BY administradora, irregularidade ORDER BY idx) AS run FROM q),
r AS (SELECT administradora, irregularidade, min(idx) AS a, max(idx) AS b, count(*) AS semestres,
        CAST(sum(p) AS BIGINT) AS total_procedentes
      FROM i GROUP BY administradora, irregularidade, run)
SELECT administradora, irregularidade, CAST(a // 2 AS VARCHAR) || 'S' || CAST(a % 2 + 1 AS VARCHAR) AS inicio,
  CAST(b // 2 AS VARCHAR) || 'S' || CAST(b % 2 + 1 AS VARCHAR) AS fim, semestres, total_procedentes
FROM r
