WITH p AS (SELECT seq, line, string_split(line, ' ') AS parts FROM access_log),
v AS (SELECT seq, line, CASE WHEN len(parts) >= 7 AND regexp_full_match(parts[4], '[0-9]{2}/[0-9]{2}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}')
                               THEN try_strptime(parts[4], '%d/%m/%Y:%H:%M:%S') END AS ts FROM p)
SELECT seq, line FROM v WHERE ts IS NULL
