-- Each reading with its sensor's count, level sum, previous level and three highest levels so far.
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY seq) AS n FROM sensor_readings
), so_far AS (
  SELECT seq, id, vc, n,
         coalesce(sum(vc) OVER w, 0)::BIGINT AS vc_sum,
         list(vc) FILTER (WHERE vc IS NOT NULL) OVER w AS levels,
         last_value(vc IGNORE NULLS) OVER (PARTITION BY id ORDER BY n ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_vc,
         vc IS NOT NULL AND row_number() OVER (PARTITION BY id, vc ORDER BY n) = 1 AS first_of_level
  FROM r WINDOW w AS (PARTITION BY id ORDER BY n)
)
SELECT seq, id, vc, n AS count, vc_sum, prev_vc, first_of_level,
       list_reverse_sort(levels)[1] AS top_1, list_reverse_sort(levels)[2] AS top_2, list_reverse_sort(levels)[3] AS top_3
FROM so_far
