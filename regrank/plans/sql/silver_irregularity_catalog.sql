-- Irregularity catalogue: one row per (year, quarter number, type, irregularity), unified period.
SELECT CAST(trim(ano, ' ') AS INTEGER) AS ano, CAST(coalesce(tnum, snum) AS INTEGER) AS periodo,
  CASE WHEN tnum IS NOT NULL THEN 'T' ELSE 'S' END AS tipo_periodo,
  trim(tipo, ' ') AS tipo, trim(irregularidade, ' ') AS irregularidade, trim(aplicacao, ' ') AS aplicacao
FROM (
  SELECT *, CAST(NULLIF(regexp_extract(trimestre, '(\d+)', 1), '') AS BIGINT) AS tnum,
    CAST(NULLIF(regexp_extract(semestre, '(\d+)', 1), '') AS BIGINT) AS snum,
    row_number() OVER (
      PARTITION BY ano, CAST(NULLIF(regexp_extract(trimestre, '(\d+)', 1), '') AS BIGINT), tipo, irregularidade
      ORDER BY CAST(_data_carga AS TIMESTAMP) DESC, _arquivo_origem DESC NULLS LAST, ano DESC NULLS LAST,
        trimestre DESC NULLS LAST, semestre DESC NULLS LAST, tipo DESC NULLS LAST,
        irregularidade DESC NULLS LAST, aplicacao DESC NULLS LAST) AS rn
  FROM irregularity_catalog_rows) d
WHERE rn = 1 AND trim(irregularidade, ' ') <> ''
