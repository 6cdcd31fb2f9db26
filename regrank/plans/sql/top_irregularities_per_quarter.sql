-- Ten irregularities with most upheld complaints per quarter.
WITH s AS ({{silver_bank_irregularities}}),
g AS (SELECT ano, trimestre, irregularidade, count(DISTINCT instituicao_financeira) AS qtd_instituicoes,
        CAST(sum(qtd_procedentes) AS BIGINT) AS total_procedentes, CAST(sum(qtd_total) AS BIGINT) AS total_reclamacoes
      FROM s GROUP BY 1, 2, 3),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY ano, trimestre ORDER BY total_procedentes DESC NULLS LAST,
        irregularidade ASC NULLS FIRST) AS INTEGER) AS rank_periodo FROM g)
SELECT * FROM r WHERE rank_periodo <= 10
