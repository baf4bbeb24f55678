-- Terms seen at least five times in summaries and bodies of distinct reviews, numbered from the most frequent.
WITH r AS (SELECT DISTINCT reviewerID, asin, reviewText, summary, overall, unixReviewTime FROM reviews),
t AS (SELECT unnest(string_split(summary, ' ')) AS term FROM r UNION ALL SELECT unnest(string_split(reviewText, ' ')) FROM r),
c AS (SELECT term, count(*) AS n FROM t WHERE term <> '' GROUP BY term HAVING count(*) >= 5)
SELECT row_number() OVER (ORDER BY n DESC, term) - 1 AS term_id, term, n AS count FROM c
