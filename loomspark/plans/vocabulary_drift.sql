-- Cleaned body tokens of distinct reviews, split by md5('42:<reviewer>:<product>') draw < 0.2 into test.
-- One row with the distinct training and test term counts, and per (test term never seen in training,
-- rating) its occurrences in test reviews.
WITH r AS (
  SELECT DISTINCT reviewerID, asin, unixReviewTime, overall, summary, reviewText FROM reviews),
c AS (
  SELECT overall,
         CASE WHEN ('0x' || substr(md5('42:' || reviewerID || ':' || asin), 1, 8))::UBIGINT / 4294967296.0 < 0.2
              THEN 'test' ELSE 'train' END AS split,
         regexp_replace(lower(regexp_replace(regexp_replace(regexp_replace(
             reviewText, '[^\x{00}-\x{7F}]+', ' ', 'g'),
             'https?://[^ \t\n\x{0B}\f\r]+|www\.[^ \t\n\x{0B}\f\r]+', '', 'g'),
             '[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)*\.[A-Za-z]+', '', 'g')), '[0-9]', '', 'g') AS t
  FROM r),
tok AS (
  SELECT split, overall, unnest(list_filter(
           string_split_regex(trim(regexp_replace(COALESCE(t, ''), '[^a-z \t\n\x{0B}\f\r]', ' ', 'g'), E' \t\n\x0B\f\r'),
                              '[ \t\n\x{0B}\f\r]+'),
           lambda w: length(w) >= 2 AND NOT list_contains(['a', 'an', 'the', 'and', 'or', 'of', 'to', 'in', 'is', 'it'], w)))
         AS term
  FROM c),
train_terms AS (SELECT DISTINCT term FROM tok WHERE split = 'train')
SELECT '__sizes__' AS term, CAST(NULL AS DOUBLE) AS overall,
       count(DISTINCT CASE WHEN split = 'train' THEN term END) AS train_terms,
       count(DISTINCT CASE WHEN split = 'test' THEN term END) AS test_terms, CAST(NULL AS BIGINT) AS occurrences
FROM tok
UNION ALL
SELECT term, overall, CAST(NULL AS BIGINT), CAST(NULL AS BIGINT), count(*) AS occurrences
FROM tok WHERE split = 'test' AND term NOT IN (SELECT term FROM train_terms)
GROUP BY term, overall
