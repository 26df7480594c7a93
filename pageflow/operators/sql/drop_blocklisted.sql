-- Four-field dump lines whose page is not on the blocklist.
WITH l AS (SELECT DISTINCT file_name, line_no, line FROM dump_lines),
s AS (SELECT file_name, line_no, string_split(line, ' ') AS f FROM l)
SELECT file_name, line_no, f[1] AS domain, f[2] AS page FROM s
WHERE len(f) = 4 AND NOT EXISTS (SELECT 1 FROM blocklist b WHERE b.page = s.f[2])
