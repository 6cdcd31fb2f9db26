-- Typed ombudsman scores: latest load per (year, period, period type, trimmed name).
SELECT CAST(ano AS INTEGER) AS ano, CAST(periodo AS INTEGER) AS periodo, trim(tipo_periodo, ' ') AS tipo_periodo,
  trim(categoria, ' ') AS categoria, trim(tipo, ' ') AS tipo, (NULLIF(trim((cnpj_if), ' '), '')) AS cnpj_if,
  trim(instituicao_financeira, ' ') AS instituicao_financeira,
  (CAST(CAST(NULLIF(trim((num_respostas_fornecidas), ' '), '') AS DECIMAL(38,6)) AS INTEGER)) AS num_respostas_fornecidas,
  (CAST(CAST(NULLIF(trim((num_respostas_atrasadas), ' '), '') AS DECIMAL(38,6)) AS INTEGER)) AS num_respostas_atrasadas,
  (CAST(replace(NULLIF(trim((tempo_medio_respostas), ' '), ''), ',', '.') AS DECIMAL(10,6))) AS tempo_medio_respostas,
  (CAST(CAST(NULLIF(trim((qtd_reclamacoes_proc_qualid), ' '), '') AS DECIMAL(38,6)) AS INTEGER)) AS qtd_reclamacoes_proc_qualid,
  (CAST(CAST(NULLIF(trim((qtd_reclamacoes_encerradas), ' '), '') AS DECIMAL(38,6)) AS INTEGER)) AS qtd_reclamacoes_encerradas,
  (CAST(CAST(NULLIF(trim((qtd_reclamacoes_proc_ouvidoria), ' '), '') AS DECIMAL(38,6)) AS INTEGER)) AS qtd_reclamacoes_proc_ouvidoria,
  trim(adesao_consumidor_gov, ' ') AS adesao_consumidor_gov,
  (CAST(replace(NULLIF(trim((nota_prazo), ' '), ''), ',', '.') AS DECIMAL(10,6))) AS nota_prazo, (CAST(replace(NULLIF(trim((nota_qualidade), ' '), ''), ',', '.') AS DECIMAL(10,6))) AS nota_qualidade, (CAST(replace(NULLIF(trim((nota_final), ' '), ''), ',', '.') AS DECIMAL(10,6))) AS nota_final,
  CAST(data_carga AS TIMESTAMP) AS data_carga
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY ano, periodo, trim(tipo_periodo, ' '), trim(instituicao_financeira, ' ')
    ORDER BY CAST(data_carga AS TIMESTAMP) DESC, CAST(ano AS VARCHAR) DESC NULLS LAST,
      CAST(periodo AS VARCHAR) DESC NULLS LAST, tipo_periodo DESC NULLS LAST, categoria DESC NULLS LAST,
      tipo DESC NULLS LAST, cnpj_if DESC NULLS LAST, instituicao_financeira DESC NULLS LAST,
      num_respostas_fornecidas DESC NULLS LAST, num_respostas_atrasadas DESC NULLS LAST,
      tempo_medio_respostas DESC NULLS LAST, qtd_reclamacoes_proc_qualid DESC NULLS LAST,
      qtd_reclamacoes_encerradas DESC NULLS LAST, qtd_reclamacoes_proc_ouvidoria DESC NULLS LAST,
      adesao_consumidor_gov DESC NULLS LAST, nota_prazo DESC NULLS LAST, nota_qualidade DESC NULLS LAST,
      nota_final DESC NULLS LAST) AS rn
  FROM ombudsman_records) d
WHERE rn = 1
