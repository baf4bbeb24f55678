-- Accuracy, hits among the top three, weighted F1 and one-vs-rest AUC of an intent classifier.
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
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY r ORDER BY p DESC, class) AS place FROM probs),
best AS (
  SELECT r, intent, class AS predicted FROM ranked WHERE place = 1),
f1 AS (
  SELECT t.intent, count(*) AS n,
         2.0 * count(*) FILTER (t.predicted = t.intent)
           / (count(*) + (SELECT count(*) FROM best g WHERE g.predicted = t.intent AND g.intent <> 'OUT_OF_SCOPE')) AS f1
  FROM best t WHERE t.intent <> 'OUT_OF_SCOPE' GROUP BY t.intent),
pairs AS (
  SELECT class, p, class = intent AS hit FROM probs UNION ALL SELECT 'micro', p, class = intent FROM probs),
placed AS (
  SELECT class, hit, rank() OVER w + (count(*) OVER (PARTITION BY class, p) - 1) / 2.0 AS mid
  FROM pairs WINDOW w AS (PARTITION BY class ORDER BY p)),
auc AS (
  SELECT class, (sum(mid) FILTER (hit) - np * (np + 1) / 2.0) / (np * nn) AS auc
  FROM placed JOIN (SELECT class, count(*) FILTER (hit) AS np, count(*) FILTER (NOT hit) AS nn FROM pairs GROUP BY class) USING (class)
  WHERE np > 0 AND nn > 0 GROUP BY class, np, nn)
SELECT (SELECT count(*) FROM best) AS n_rows,
       (SELECT avg(CAST(predicted = intent AS INT)) FROM best) AS accuracy,
       (SELECT count(*) FROM ranked WHERE class = intent AND place <= 3) / (SELECT count(*) FROM best) AS recall_at_3,
       (SELECT CAST(sum(f1 * n) / sum(n) AS DOUBLE) FROM f1) AS weighted_f1,
       (SELECT CAST(avg(auc) AS DOUBLE) FROM auc WHERE class <> 'micro') AS macro_auc,
       (SELECT CAST(max(auc) AS DOUBLE) FROM auc WHERE class = 'micro') AS micro_auc
