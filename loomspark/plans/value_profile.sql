-- Rows per value of four columns, and the number of different values of each.
WITH l AS (SELECT 'userevent' AS "column", userevent AS value FROM shop_events
           UNION ALL SELECT 'brand', brand FROM shop_events
           UNION ALL SELECT 'ontology', ontology FROM shop_events
           UNION ALL SELECT 'source_file', source_file FROM shop_events)
SELECT "column", value, count(*) AS n FROM l GROUP BY "column", value
UNION ALL
SELECT "column", '__distinct__', count(DISTINCT value) FROM l GROUP BY "column"
