-- Conglomerate member sums against the conglomerate's own complaint row.
WITH m AS ({{silver_conglomerate_complaints}}), b AS ({{silver_bank_complaints}}),
p AS (SELECT conglomerado, ano, trimestre, count(DISTINCT instituicao_financeira) AS membros,
        CAST(sum(qtd_procedentes) AS BIGINT) AS soma_membros_procedentes,
        CAST(sum(qtd_total_respondidas) AS BIGINT) AS soma_membros_respondidas
      FROM m GROUP BY conglomerado, ano, trimestre)
SELECT p.conglomerado, p.ano, p.trimestre, membros, soma_membros_procedentes,
  b.qtd_reclamacoes_procedentes AS procedentes_ranking,
  soma_membros_procedentes - b.qtd_reclamacoes_procedentes AS diferenca_procedentes,
  soma_membros_respondidas, b.qtd_total_reclamacoes_respondidas AS respondidas_ranking,
  soma_membros_respondidas - b.qtd_total_reclamacoes_respondidas AS diferenca_respondidas,
  b.instituicao_financeira IS NOT NULL AS encontrado
FROM p LEFT JOIN b ON p.ano = b.ano AND p.trimestre = b.trimestre AND p.conglomerado = b.instituicao_financeira
