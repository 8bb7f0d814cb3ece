WITH n AS (SELECT *, row_number() OVER (PARTITION BY user_id, ad_id, CAST(make_timestamp((ts + 28800) * 1000000) AS DATE) ORDER BY seq) AS n
           FROM ad_clicks)
SELECT user_id, ad_id, province, city, ts, seq FROM n WHERE n <= 100
