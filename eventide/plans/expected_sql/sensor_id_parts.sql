-- Pieces of id cut at '_', trailing empty pieces dropped.
WITH base AS (SELECT seq, id, CASE WHEN strpos(id, '_') = 0 THEN [id]
                                   ELSE string_split(regexp_replace(id, '_+$', ''), '_') END AS parts
              FROM sensor_readings),
trimmed AS (SELECT seq, id, CASE WHEN strpos(id, '_') > 0 AND regexp_replace(id, '_+$', '') = '' THEN []
                                 ELSE parts END AS parts FROM base)
SELECT seq, id, unnest(parts) AS word, length(unnest(parts))::INTEGER AS length FROM trimmed
