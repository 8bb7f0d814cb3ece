WITH l AS (SELECT seq, line, regexp_replace(line, ' +$', '') AS s FROM text_lines),
w AS (SELECT seq, CASE WHEN line = '' THEN [''] WHEN s = '' THEN []::VARCHAR[] ELSE string_split(s, ' ') END AS ws FROM l),
o AS (SELECT seq, unnest(generate_series(1, len(ws))) AS position, unnest(ws) AS word FROM w)
SELECT seq, position::INTEGER AS position, word, row_number() OVER (PARTITION BY word ORDER BY seq, position) AS count FROM o
