-- Bank irregularities: one row per raw key, then typed.
SELECT CAST(trim(ano, ' ') AS INTEGER) AS ano, CAST((CAST(NULLIF(regexp_extract((trimestre), '(\d+)', 1), '') AS BIGINT)) AS INTEGER) AS trimestre,
  (CASE WHEN starts_with((categoria), 'Top') OR ((false) AND starts_with((categoria), 'Mais de quatro')) THEN 'Top' ELSE 'Demais' END) AS categoria, trim(tipo, ' ') AS tipo, (NULLIF(trim((cnpj_if), ' '), '')) AS cnpj_if,
  trim(instituicao_financeira, ' ') AS instituicao_financeira, trim(irregularidade, ' ') AS irregularidade,
  coalesce((CASE WHEN lower(trim((quantidade_de_reclamacoes_procedentes), ' ')) IN ('', 'na', 'n/a', 'null') THEN NULL ELSE CAST(trim((quantidade_de_reclamacoes_procedentes), ' ') AS BIGINT) END), (CASE WHEN lower(trim((quantidade_de_reclamacoes_reguladas_procedentes), ' ')) IN ('', 'na', 'n/a', 'null') THEN NULL ELSE CAST(trim((quantidade_de_reclamacoes_reguladas_procedentes), ' ') AS BIGINT) END)) AS qtd_procedentes,
  (CASE WHEN lower(trim((quantidade_de_reclamacoes_reguladas_outras), ' ')) IN ('', 'na', 'n/a', 'null') THEN NULL ELSE CAST(trim((quantidade_de_reclamacoes_reguladas_outras), ' ') AS BIGINT) END) AS qtd_outras,
  (CASE WHEN lower(trim((quantidade_de_reclamacoes_nao_reguladas), ' ')) IN ('', 'na', 'n/a', 'null') THEN NULL ELSE CAST(trim((quantidade_de_reclamacoes_nao_reguladas), ' ') AS BIGINT) END) AS qtd_nao_reguladas,
  (CASE WHEN lower(trim((quantidade_total_de_reclamacoes), ' ')) IN ('', 'na', 'n/a', 'null') THEN NULL ELSE CAST(trim((quantidade_total_de_reclamacoes), ' ') AS BIGINT) END) AS qtd_total,
  (CASE WHEN lower(trim((quantidade_de_reclamacoes_reguladas_procedentes_extrapoladas), ' ')) IN ('', 'na', 'n/a', 'null') THEN NULL ELSE CAST(trim((quantidade_de_reclamacoes_reguladas_procedentes_extrapoladas), ' ') AS BIGINT) END) AS qtd_procedentes_extrapoladas,
  trim(_arquivo_origem, ' ') AS arquivo_origem, CAST(_data_carga AS TIMESTAMP) AS data_carga
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY ano, (CAST(NULLIF(regexp_extract((trimestre), '(\d+)', 1), '') AS BIGINT)), instituicao_financeira, irregularidade
    ORDER BY CAST(_data_carga AS TIMESTAMP) DESC, _arquivo_origem DESC NULLS LAST,
      ano DESC NULLS LAST, trimestre DESC NULLS LAST, categoria DESC NULLS LAST, tipo DESC NULLS LAST,
      cnpj_if DESC NULLS LAST, instituicao_financeira DESC NULLS LAST, irregularidade DESC NULLS LAST,
      quantidade_de_reclamacoes_reguladas_procedentes DESC NULLS LAST,
      quantidade_de_reclamacoes_reguladas_outras DESC NULLS LAST,
      quantidade_de_reclamacoes_nao_reguladas DESC NULLS LAST,
      quantidade_total_de_reclamacoes DESC NULLS LAST,
      quantidade_de_reclamacoes_procedentes DESC NULLS LAST,
      quantidade_de_reclamacoes_reguladas_procedentes_extrapoladas DESC NULLS LAST) AS rn
  FROM bank_irregularity_rows) d
WHERE rn = 1
