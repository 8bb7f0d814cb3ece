SELECT province, ad_id, count(*) AS clicks FROM ad_clicks GROUP BY 1, 2
