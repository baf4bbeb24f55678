-- Activity segment of every user by valid training events, repeats counted.
SELECT uuid AS user_id, count(*) AS n_events,
       CASE WHEN count(*) <= 3 THEN 'light' WHEN count(*) < 20 THEN 'medium' ELSE 'heavy' END AS segment,
       CASE WHEN count(*) < 20 THEN 'lt20' ELSE 'ge20' END AS model_segment
FROM shop_events
WHERE userevent IN ('pageView', 'addToCart', 'buy') AND source_file LIKE 'train%'
GROUP BY uuid
