-- PDF documents of the download folder with their size.
SELECT path, string_split(path, '/')[-1] AS file_name,
  CASE WHEN len(string_split(path, '/')) >= 2 THEN string_split(path, '/')[-2] END AS ano_pasta,
  CAST(length AS BIGINT) AS length
FROM landed_files WHERE ends_with(path, '.pdf')
