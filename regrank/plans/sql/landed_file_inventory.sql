-- CSV files of the download folder with their year folder.
SELECT path, string_split(path, '/')[-1] AS file_name,
  CASE WHEN len(string_split(path, '/')) >= 2 THEN string_split(path, '/')[-2] END AS ano_pasta
FROM landed_files WHERE ends_with(path, '.csv')
