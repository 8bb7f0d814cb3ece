WITH views AS (
  SELECT seq, user_id, row_number() OVER (ORDER BY seq) AS n FROM user_behavior WHERE behavior = 'pv'
), marked AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY n) = 1 AS is_new FROM views
)
SELECT seq, user_id, n AS views_so_far, (sum(is_new::INT) OVER (ORDER BY n))::BIGINT AS visitors_so_far FROM marked
