-- Ombudsman ranking per period by final score and by complaint volume.
WITH s AS ({{silver_ombudsman}})
SELECT ano, periodo, tipo_periodo, CASE WHEN starts_with(categoria, 'Top') THEN 'Top' ELSE 'Demais' END AS categoria,
  tipo, cnpj_if, instituicao_financeira, num_respostas_fornecidas, num_respostas_atrasadas, tempo_medio_respostas,
  qtd_reclamacoes_proc_qualid, qtd_reclamacoes_encerradas, qtd_reclamacoes_proc_ouvidoria, adesao_consumidor_gov,
  nota_prazo, nota_qualidade, nota_final,
  CAST(row_number() OVER (PARTITION BY ano, periodo, tipo_periodo ORDER BY nota_final DESC NULLS LAST,
    instituicao_financeira ASC NULLS FIRST) AS INTEGER) AS ranking_nota,
  CAST(row_number() OVER (PARTITION BY ano, periodo, tipo_periodo ORDER BY qtd_reclamacoes_proc_ouvidoria DESC NULLS LAST,
    instituicao_financeira ASC NULLS FIRST) AS INTEGER) AS ranking_volume_reclamacoes,
  data_carga
FROM s
