-- Accuracy per rejection threshold, and the threshold that best finds out-of-scope messages.
WITH best AS (
  SELECT intent, list_sort(list_transform(scores, lambda s: {'m': -s.probability, 'c': s.intent}))[1] AS b
  FROM utterances WHERE sample = 'test' AND len(scores) > 0),
steps AS (SELECT CAST(i AS INT) AS i FROM range(100) t(i)),
judged AS (
  SELECT i, intent, CASE WHEN CAST(-b.m AS DECIMAL(18, 12)) >= CAST(i / 100 AS DECIMAL(18, 12)) THEN b.c ELSE 'OUT_OF_SCOPE' END = intent AS hit
  FROM best CROSS JOIN steps),
sweep AS (
  SELECT i, avg(CAST(hit AS INT)) AS a, avg(CAST(hit AS INT)) FILTER (intent <> 'OUT_OF_SCOPE') AS ai,
         avg(CAST(hit AS INT)) FILTER (intent = 'OUT_OF_SCOPE') AS ao
  FROM steps LEFT JOIN judged USING (i) GROUP BY i),
choice AS (
  SELECT i FROM sweep WHERE coalesce(ai >= 0.95 * (SELECT max(ai) FROM sweep), true) ORDER BY ao DESC NULLS LAST, i LIMIT 1)
SELECT i / 100 AS threshold, a AS acc, ai AS in_scope_acc, ao AS out_scope_acc, i = (SELECT i FROM choice) AS chosen FROM sweep
