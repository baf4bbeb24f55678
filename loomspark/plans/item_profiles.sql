-- Valid training events per item, and their spread over users.
WITH u AS (SELECT sourceprodid AS item_id, count(*) AS n, min(clicked_epoch) AS first_epoch FROM shop_events
           WHERE userevent IN ('pageView', 'addToCart', 'buy') AND source_file LIKE 'train%' GROUP BY sourceprodid, uuid)
SELECT item_id, CAST(sum(n) AS BIGINT) AS n_events, make_timestamp(min(first_epoch) * 1000000) AS first_time,
       min(n) AS min_user_events, max(n) AS max_user_events, avg(n) AS mean_user_events
FROM u GROUP BY item_id
