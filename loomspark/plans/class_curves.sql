-- Precision, recall and false-positive rate per class and pooled, at every probability that occurs.
WITH rows_ AS (
  SELECT row_number() OVER () AS r, intent, scores FROM utterances WHERE sample = 'test' AND len(scores) > 0),
listed AS (
  SELECT r, s.intent AS class, max(s.probability) AS p FROM (SELECT r, unnest(scores) AS s FROM rows_) GROUP BY ALL),
classes AS (
  SELECT class FROM listed UNION SELECT intent FROM rows_ UNION SELECT 'OUT_OF_SCOPE'),
probs AS (
  SELECT r, intent, c.class, CASE WHEN c.class = 'OUT_OF_SCOPE'
           THEN round(greatest(1 - (SELECT sum(p) FROM listed l WHERE l.r = rows_.r), 0), 6) ELSE coalesce(p, 0) END AS p
  FROM rows_ CROSS JOIN classes c LEFT JOIN listed USING (r, class) WHERE c.class IS NOT NULL),
pairs AS (
  SELECT class, p, class = intent AS hit FROM probs UNION ALL SELECT 'micro', p, class = intent FROM probs),
points AS (
  SELECT class, p, sum(count(*) FILTER (hit)) OVER w AS tp, sum(count(*) FILTER (NOT hit)) OVER w AS fp,
         sum(count(*) FILTER (hit)) OVER a AS np, sum(count(*) FILTER (NOT hit)) OVER a AS nn
  FROM pairs GROUP BY class, p WINDOW w AS (PARTITION BY class ORDER BY p DESC), a AS (PARTITION BY class))
SELECT class, p AS threshold, CAST(tp AS BIGINT) AS tp, CAST(fp AS BIGINT) AS fp,
       CAST(tp / nullif(tp + fp, 0) AS DOUBLE) AS precision, CAST(tp / nullif(np, 0) AS DOUBLE) AS recall,
       CAST(fp / nullif(nn, 0) AS DOUBLE) AS fpr
FROM points
