-- Summary TF-IDF: lower-cased runs of 2+ word characters as 1- to 3-grams; weight = count ·
-- (ln((1 + n) / (1 + df)) + 1) over terms with df >= 2, divided by the document's L2 norm.
WITH docs AS (
  SELECT DISTINCT reviewerID, asin, unixReviewTime, summary
  FROM (SELECT DISTINCT reviewerID, asin, unixReviewTime, overall, summary, reviewText FROM reviews)),
tk AS (
  SELECT *, regexp_extract_all(lower(COALESCE(summary, '')), '\b\w\w+\b') AS toks FROM docs),
grams AS (
  SELECT reviewerID, asin, unixReviewTime, summary,
         unnest(list_concat(
           list_transform(range(1, len(toks) + 1), lambda i: toks[i]),
           list_transform(range(1, len(toks)), lambda i: toks[i] || ' ' || toks[i + 1]),
           list_transform(range(1, len(toks) - 1), lambda i: toks[i] || ' ' || toks[i + 1] || ' ' || toks[i + 2])))
         AS term
  FROM tk),
tf AS (
  SELECT reviewerID, asin, unixReviewTime, summary, term, count(*) AS tf FROM grams GROUP BY ALL),
df AS (SELECT term, count(*) AS df FROM tf GROUP BY term HAVING count(*) >= 2),
n AS (SELECT count(*) AS n FROM docs),
w AS (
  SELECT tf.*, tf.tf * (ln((1.0 + n.n) / (1.0 + df.df)) + 1.0) AS w FROM tf JOIN df USING (term), n),
norms AS (SELECT reviewerID, asin, unixReviewTime, summary, sqrt(sum(w * w)) AS norm FROM w GROUP BY ALL)
SELECT w.reviewerID, w.asin, w.unixReviewTime, w.term, w.w / norms.norm AS weight
FROM w JOIN norms USING (reviewerID, asin, unixReviewTime, summary)
WHERE w.w / norms.norm > 0
