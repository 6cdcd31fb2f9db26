-- Consortium irregularity rows ranked within administrator and within irregularity per half-year.
WITH s AS ({{silver_consortium_irregularities}}),
r1 AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY ano, semestre, administradora ORDER BY qtd_procedentes DESC NULLS LAST,
    ano NULLS FIRST, semestre NULLS FIRST, cnpj_ac NULLS FIRST, administradora NULLS FIRST, irregularidade NULLS FIRST,
    qtd_outras NULLS FIRST, qtd_nao_reguladas NULLS FIRST, qtd_total NULLS FIRST, data_carga NULLS FIRST) AS INTEGER)
    AS ranking_dentro_administradora
  FROM s)
SELECT ano, semestre, cnpj_ac, administradora, irregularidade, qtd_procedentes, qtd_outras, qtd_nao_reguladas, qtd_total,
  ranking_dentro_administradora,
  CAST(row_number() OVER (PARTITION BY ano, semestre, irregularidade ORDER BY qtd_procedentes DESC NULLS LAST,
    ano NULLS FIRST, semestre NULLS FIRST, cnpj_ac NULLS FIRST, administradora NULLS FIRST, irregularidade NULLS FIRST,
    qtd_outras NULLS FIRST, qtd_nao_reguladas NULLS FIRST, qtd_total NULLS FIRST, data_carga NULLS FIRST,
    ranking_dentro_administradora) AS INTEGER) AS ranking_dentro_irregularidade,
  data_carga
FROM r1
