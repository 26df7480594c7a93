-- Lines of every landed dump file, each (file_name, line_no) once.
SELECT DISTINCT d.file_name, d.line_no, d.line FROM dump_lines d
WHERE EXISTS (SELECT 1 FROM folder_listing l WHERE l.path = 'landing/' || d.file_name)
  AND regexp_full_match(d.file_name, 'pageviews-[0-9]{8}-[0-9]{2}0000\.gz')
  AND try_strptime(substr(d.file_name, 11, 8), '%Y%m%d') IS NOT NULL
  AND TRY_CAST(substr(d.file_name, 20, 2) AS INTEGER) <= 23
