-- Sorted quarter labels of the raw bank irregularity rows.
WITH l AS (
  SELECT DISTINCT NULLIF(trim(ano, ' '), '') || 'T' || NULLIF(regexp_extract(trimestre, '(\d+)', 1), '') AS periodo
  FROM bank_irregularity_rows)
SELECT CAST(row_number() OVER (ORDER BY periodo) AS INTEGER) AS ordem, periodo FROM l WHERE periodo IS NOT NULL
