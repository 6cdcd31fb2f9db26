-- Business keys loaded more than once in the raw bank complaints.
SELECT CAST(trim(ano, ' ') AS INTEGER) AS ano, CAST(NULLIF(substr(trim(trimestre, ' '), 1, 1), '') AS INTEGER) AS trimestre,
  trim(instituicao_financeira, ' ') AS instituicao_financeira, count(*) AS linhas, count(DISTINCT data_carga) AS cargas,
  max(CAST(data_carga AS TIMESTAMP)) AS ultima_carga
FROM bank_complaint_extracts GROUP BY 1, 2, 3 HAVING count(*) > 1
