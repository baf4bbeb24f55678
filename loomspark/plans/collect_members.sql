-- Items, brands and categories that each user touched per event, and the items of each brand, from valid training events.
WITH t AS (SELECT * FROM shop_events
           WHERE userevent IN ('pageView', 'addToCart', 'buy') AND source_file LIKE 'train%'),
l AS (SELECT uuid AS user_id, userevent AS event, 'item' AS kind, sourceprodid AS v FROM t WHERE userevent <> 'pageView'
      UNION ALL SELECT uuid, userevent, 'brand', brand FROM t
      UNION ALL SELECT uuid, userevent, 'category', ontology FROM t
      UNION ALL SELECT brand, 'all', 'brand_items', sourceprodid FROM t WHERE brand IS NOT NULL)
SELECT user_id, event, kind, list_sort(list(DISTINCT v)) AS "values"
FROM l WHERE v IS NOT NULL GROUP BY user_id, event, kind
