WITH p AS (SELECT seq, string_split(line, ' ') AS parts FROM access_log),
v AS (SELECT seq, parts[7] AS url, parts[6] AS method,
             CASE WHEN len(parts) >= 7 AND regexp_full_match(parts[4], '[0-9]{2}/[0-9]{2}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}')
                  THEN epoch(try_strptime(parts[4], '%d/%m/%Y:%H:%M:%S'))::BIGINT END AS t FROM p),
g AS (SELECT seq, url, t, max(t) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m
      FROM v WHERE t IS NOT NULL AND method = 'GET'),
x AS (SELECT url, t - t % 5 + 5 * (i + 1) AS e, m FROM g, range(120) r(i)),
c AS (SELECT e, url, count(*) AS views FROM x WHERE m IS NULL OR NOT (m - 1 >= e + 60) GROUP BY e, url),
k AS (SELECT *, row_number() OVER (PARTITION BY e ORDER BY views DESC, url) AS rank FROM c)
SELECT make_timestamp(e * 1000000) AS window_end, rank::INTEGER AS rank, url, views FROM k WHERE rank <= 5
