-- Distinct reviews with the body cleaned: non-ASCII runs to a space, URLs and e-mail addresses removed,
-- lower case, digits removed, other non-letters to a space, then tokens shorter than two letters and the
-- stop words a, an, the, and, or, of, to, in, is, it dropped.  Null bodies stay null.
WITH r AS (
  SELECT DISTINCT reviewerID, asin, unixReviewTime, overall, summary, reviewText FROM reviews),
c AS (
  SELECT reviewerID, asin, unixReviewTime,
         regexp_replace(lower(regexp_replace(regexp_replace(regexp_replace(
             reviewText, '[^\x{00}-\x{7F}]+', ' ', 'g'),
             'https?://[^ \t\n\x{0B}\f\r]+|www\.[^ \t\n\x{0B}\f\r]+', '', 'g'),
             '[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)*\.[A-Za-z]+', '', 'g')), '[0-9]', '', 'g') AS t
  FROM r)
SELECT reviewerID, asin, unixReviewTime,
       CASE WHEN t IS NULL THEN NULL ELSE array_to_string(list_filter(
         string_split_regex(trim(regexp_replace(t, '[^a-z \t\n\x{0B}\f\r]', ' ', 'g'), E' \t\n\x0B\f\r'),
                            '[ \t\n\x{0B}\f\r]+'),
         lambda w: length(w) >= 2 AND NOT list_contains(['a', 'an', 'the', 'and', 'or', 'of', 'to', 'in', 'is', 'it'], w)),
         ' ') END AS clean_text
FROM c
