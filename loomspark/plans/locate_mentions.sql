-- Every whole-word, case-exact occurrence of each distinct (string, type) of a transcript, by brute force over positions.
WITH m AS (
  SELECT DISTINCT _id, text, x.string AS string, x.type AS type
  FROM (SELECT _id, text, unnest(entity) AS x FROM transcripts) WHERE length(x.string) > 0),
p AS (
  SELECT _id, text, string, type, CAST(g AS INTEGER) AS start
  FROM m, generate_series(0, length(text) - length(string)) AS t(g)
  WHERE substr(text, g + 1, length(string)) = string)
SELECT _id, type, string, start, CAST(start + length(string) AS INTEGER) AS "end" FROM p
WHERE (start = 0 OR NOT regexp_matches(substr(text, start, 1), '[\p{L}\p{Nd}]'))
  AND (start + length(string) = length(text) OR NOT regexp_matches(substr(text, start + length(string) + 1, 1), '[\p{L}\p{Nd}]'))
