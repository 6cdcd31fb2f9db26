-- Consortium irregularities: one row per raw key, then typed.
SELECT CAST(trim(ano, ' ') AS INTEGER) AS ano,
  CAST(NULLIF(regexp_extract(semestre, '(\d+)', 1), '') AS INTEGER) AS semestre,
  NULLIF(trim(cnpj_ac, ' '), '') AS cnpj_ac, trim(administradora_de_consorcio, ' ') AS administradora,
  trim(irregularidade, ' ') AS irregularidade,
  CASE WHEN lower(trim(quantidade_de_reclamacoes_reguladas_procedentes, ' ')) IN ('', 'na', 'n/a', 'null') THEN NULL ELSE CAST(trim(quantidade_de_reclamacoes_reguladas_procedentes, ' ') AS BIGINT) END AS qtd_procedentes,
  CASE WHEN lower(trim(quantidade_de_reclamacoes_reguladas_outras, ' ')) IN ('', 'na', 'n/a', 'null') THEN NULL ELSE CAST(trim(quantidade_de_reclamacoes_reguladas_outras, ' ') AS BIGINT) END AS qtd_outras,
  CASE WHEN lower(trim(quantidade_de_reclamacoes_nao_reguladas, ' ')) IN ('', 'na', 'n/a', 'null') THEN NULL ELSE CAST(trim(quantidade_de_reclamacoes_nao_reguladas, ' ') AS BIGINT) END AS qtd_nao_reguladas,
  CASE WHEN lower(trim(quantidade_total_de_reclamacoes, ' ')) IN ('', 'na', 'n/a', 'null') THEN NULL ELSE CAST(trim(quantidade_total_de_reclamacoes, ' ') AS BIGINT) END AS qtd_total,
  trim(_arquivo_origem, ' ') AS arquivo_origem, CAST(_data_carga AS TIMESTAMP) AS data_carga
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY ano, CAST(NULLIF(regexp_extract(semestre, '(\d+)', 1), '') AS BIGINT), administradora_de_consorcio, irregularidade
    ORDER BY CAST(_data_carga AS TIMESTAMP) DESC, _arquivo_origem DESC NULLS LAST,
      ano DESC NULLS LAST, semestre DESC NULLS LAST, cnpj_ac DESC NULLS LAST,
      administradora_de_consorcio DESC NULLS LAST, irregularidade DESC NULLS LAST,
      quantidade_de_reclamacoes_reguladas_procedentes DESC NULLS LAST,
      quantidade_de_reclamacoes_reguladas_outras DESC NULLS LAST,
      quantidade_de_reclamacoes_nao_reguladas DESC NULLS LAST,
      quantidade_total_de_reclamacoes DESC NULLS LAST) AS rn
  FROM consortium_irregularity_rows) d
WHERE rn = 1
