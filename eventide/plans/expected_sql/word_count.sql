-- Words: cut at ' ', trailing empty pieces dropped; '' line is one empty word; all-space line has none.
WITH l AS (SELECT seq, line, regexp_replace(line, ' +$', '') AS s FROM text_lines),
w AS (SELECT CASE WHEN line = '' THEN [''] WHEN s = '' THEN []::VARCHAR[] ELSE string_split(s, ' ') END AS ws FROM l)
SELECT word, count(*) AS count FROM (SELECT unnest(ws) AS word FROM w) GROUP BY word
