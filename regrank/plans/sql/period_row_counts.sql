-- Raw bank complaint rows per extraction period.
SELECT ano_extracao, periodo_extracao, count(*) AS linhas FROM bank_complaint_extracts GROUP BY 1, 2
