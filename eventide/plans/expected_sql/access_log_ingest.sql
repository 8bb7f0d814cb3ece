WITH p AS (SELECT seq, string_split(line, ' ') AS parts FROM access_log),
v AS (SELECT seq, parts, CASE WHEN len(parts) >= 7 AND regexp_full_match(parts[4], '[0-9]{2}/[0-9]{2}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}')
                               THEN try_strptime(parts[4], '%d/%m/%Y:%H:%M:%S') END AS ts FROM p)
SELECT seq, parts[1] AS ip, parts[2] AS user_id, ts, parts[6] AS method, parts[7] AS url FROM v WHERE ts IS NOT NULL
