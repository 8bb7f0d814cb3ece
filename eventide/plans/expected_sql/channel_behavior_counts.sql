SELECT channel, behavior, count(*) AS events FROM marketing_events GROUP BY 1, 2
