WITH p AS (SELECT seq, string_split(line, ' ') AS parts FROM access_log),
v AS (SELECT seq, parts[7] AS url, parts[6] AS method,
             CASE WHEN len(parts) >= 7 AND regexp_full_match(parts[4], '[0-9]{2}/[0-9]{2}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}')
                  THEN epoch(try_strptime(parts[4], '%d/%m/%Y:%H:%M:%S'))::BIGINT END AS t FROM p),
g AS (SELECT seq, url, t, max(t) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m
      FROM v WHERE t IS NOT NULL AND method = 'GET')
SELECT seq, url, make_timestamp(t * 1000000) AS ts FROM g WHERE m IS NOT NULL AND m - 1 >= t - t % 5 + 600 + 60
