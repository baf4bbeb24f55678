-- Valid training events per user, and their spread over items, categories and brands; a missing category or brand is a value.
WITH t AS (SELECT uuid AS user_id, sourceprodid AS item, coalesce(ontology, 'missing') AS category,
                  coalesce(brand, 'missing') AS brand, price, clicked_epoch FROM shop_events
           WHERE userevent IN ('pageView', 'addToCart', 'buy') AND source_file LIKE 'train%'),
u AS (SELECT user_id, count(*) AS n_events, avg(price) AS mean_price, make_timestamp(min(clicked_epoch) * 1000000) AS first_time
      FROM t GROUP BY user_id),
i AS (SELECT user_id, min(n) AS lo, max(n) AS hi, avg(n) AS mid FROM (SELECT user_id, count(*) AS n FROM t GROUP BY user_id, item) GROUP BY user_id),
c AS (SELECT user_id, min(n) AS lo, max(n) AS hi, avg(n) AS mid FROM (SELECT user_id, count(*) AS n FROM t GROUP BY user_id, category) GROUP BY user_id),
b AS (SELECT user_id, min(n) AS lo, max(n) AS hi, avg(n) AS mid FROM (SELECT user_id, count(*) AS n FROM t GROUP BY user_id, brand) GROUP BY user_id)
SELECT user_id, n_events, mean_price, first_time, i.lo AS min_item_events, i.hi AS max_item_events, i.mid AS mean_item_events,
       c.lo AS min_category_events, c.hi AS max_category_events, c.mid AS mean_category_events,
       b.lo AS min_brand_events, b.hi AS max_brand_events, b.mid AS mean_brand_events
FROM u JOIN i USING (user_id) JOIN c USING (user_id) JOIN b USING (user_id)
