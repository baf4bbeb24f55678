-- Two brands for each user with under 20 valid training events: by strongest event, then the latest time of it, then name.
WITH t AS (SELECT *, CASE userevent WHEN 'buy' THEN 3 WHEN 'addToCart' THEN 2 ELSE 1 END AS strength FROM shop_events
           WHERE userevent IN ('pageView', 'addToCart', 'buy') AND source_file LIKE 'train%'
           QUALIFY count(*) OVER (PARTITION BY uuid) < 20),
b AS (SELECT uuid, brand, userevent, strength, clicked_epoch FROM t WHERE brand IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY uuid, brand ORDER BY strength DESC, clicked_epoch DESC) = 1)
SELECT uuid AS user_id, CAST(row_number() OVER w AS INT) AS rank, brand, userevent AS best_event
FROM b WINDOW w AS (PARTITION BY uuid ORDER BY strength DESC, clicked_epoch DESC, brand)
QUALIFY row_number() OVER w <= 2
