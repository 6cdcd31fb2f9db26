-- Complaints by conglomerate member: one row per raw key, then typed.
SELECT CAST(trim(ano, ' ') AS INTEGER) AS ano,
  CAST(NULLIF(regexp_extract(trimestre, '(\d+)', 1), '') AS INTEGER) AS trimestre,
  CASE WHEN starts_with(categoria, 'Top') THEN 'Top' ELSE 'Demais' END AS categoria,
  trim(tipo, ' ') AS tipo, NULLIF(trim(cnpj_if, ' '), '') AS cnpj_if, trim(conglomerado, ' ') AS conglomerado,
  trim(instituicao_financeira, ' ') AS instituicao_financeira,
  CAST(replace(replace(NULLIF(trim(indice, ' '), ''), '.', ''), ',', '.') AS DECIMAL(10,2)) AS indice,
  CASE WHEN lower(trim(quantidade_total_de_reclamacoes_respondidas, ' ')) IN ('', 'na', 'n/a', 'null') THEN NULL ELSE CAST(trim(quantidade_total_de_reclamacoes_respondidas, ' ') AS BIGINT) END AS qtd_total_respondidas,
  CASE WHEN lower(trim(quantidade_de_reclamacoes_procedentes, ' ')) IN ('', 'na', 'n/a', 'null') THEN NULL ELSE CAST(trim(quantidade_de_reclamacoes_procedentes, ' ') AS BIGINT) END AS qtd_procedentes,
  CASE WHEN lower(trim(quantidade_de_reclamacoes_procedentes_extrapoladas, ' ')) IN ('', 'na', 'n/a', 'null') THEN NULL ELSE CAST(trim(quantidade_de_reclamacoes_procedentes_extrapoladas, ' ') AS BIGINT) END AS qtd_procedentes_extrapoladas,
  CASE WHEN lower(trim(quantidade_total_de_reclamacoes_analisadas, ' ')) IN ('', 'na', 'n/a', 'null') THEN NULL ELSE CAST(trim(quantidade_total_de_reclamacoes_analisadas, ' ') AS BIGINT) END AS qtd_analisadas,
  trim(_arquivo_origem, ' ') AS arquivo_origem, CAST(_data_carga AS TIMESTAMP) AS data_carga
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY ano, CAST(NULLIF(regexp_extract(trimestre, '(\d+)', 1), '') AS BIGINT), cnpj_if, instituicao_financeira
    ORDER BY CAST(_data_carga AS TIMESTAMP) DESC, _arquivo_origem DESC NULLS LAST,
      ano DESC NULLS LAST, trimestre DESC NULLS LAST, categoria DESC NULLS LAST, tipo DESC NULLS LAST,
      cnpj_if DESC NULLS LAST, conglomerado DESC NULLS LAST, instituicao_financeira DESC NULLS LAST,
      indice DESC NULLS LAST, quantidade_total_de_reclamacoes_respondidas DESC NULLS LAST,
      quantidade_de_reclamacoes_procedentes DESC NULLS LAST,
      quantidade_de_reclamacoes_procedentes_extrapoladas DESC NULLS LAST,
      quantidade_total_de_reclamacoes_analisadas DESC NULLS LAST) AS rn
  FROM conglomerate_complaint_rows) d
WHERE rn = 1
