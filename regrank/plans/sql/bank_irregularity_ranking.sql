-- Bank irregularity rows ranked within institution and within irregularity per quarter.
WITH s AS ({{silver_bank_irregularities}}),
r1 AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY ano, trimestre, instituicao_financeira ORDER BY qtd_procedentes DESC NULLS LAST,
    ano NULLS FIRST, trimestre NULLS FIRST, categoria NULLS FIRST, tipo NULLS FIRST, cnpj_if NULLS FIRST,
    instituicao_financeira NULLS FIRST, irregularidade NULLS FIRST, qtd_outras NULLS FIRST,
    qtd_nao_reguladas NULLS FIRST, qtd_total NULLS FIRST, data_carga NULLS FIRST) AS INTEGER) AS ranking_dentro_instituicao
  FROM s)
SELECT ano, trimestre, categoria, tipo, cnpj_if, instituicao_financeira, irregularidade, qtd_procedentes, qtd_outras,
  qtd_nao_reguladas, qtd_total, ranking_dentro_instituicao,
  CAST(row_number() OVER (PARTITION BY ano, trimestre, irregularidade ORDER BY qtd_procedentes DESC NULLS LAST,
    ano NULLS FIRST, trimestre NULLS FIRST, categoria NULLS FIRST, tipo NULLS FIRST, cnpj_if NULLS FIRST,
    instituicao_financeira NULLS FIRST, irregularidade NULLS FIRST, qtd_outras NULLS FIRST,
    qtd_nao_reguladas NULLS FIRST, qtd_total NULLS FIRST, data_carga NULLS FIRST,
    ranking_dentro_instituicao) AS INTEGER) AS ranking_dentro_irregularidade,
  data_carga
FROM r1
