-- Files whose lines were delivered more than once.
SELECT file_name, count(*) AS n_rows, count(DISTINCT line_no) AS n_lines, count(*) - count(DISTINCT line_no) AS surplus
FROM dump_lines GROUP BY file_name HAVING count(*) > count(DISTINCT line_no)
