-- Per transcript: entity count, out-of-range spans, mismatched mentions, intersecting pairs, type coverage.
WITH e AS (
  SELECT _id, text, i, x.string AS string, x.span[1] AS s, x.span[2] AS en, x.type AS type
  FROM (SELECT _id, text, unnest(entity) AS x, generate_subscripts(entity, 1) AS i FROM transcripts)),
f AS (
  SELECT *, COALESCE(s < 0 OR en > length(text) OR s >= en, true) AS oor FROM e),
pairs AS (
  SELECT a._id, COUNT(*) AS n FROM f a JOIN f b ON a._id = b._id AND a.i < b.i
  WHERE a.s < b.en AND b.s < a.en GROUP BY a._id)
SELECT t._id,
       CAST(len(t.entity) AS INTEGER) AS n_entities,
       CAST((SELECT COUNT(*) FROM f WHERE f._id = t._id AND oor) AS INTEGER) AS n_out_of_range,
       CAST((SELECT COUNT(*) FROM f WHERE f._id = t._id AND NOT oor AND substr(f.text, f.s + 1, f.en - f.s) <> f.string)
            AS INTEGER) AS n_mismatch,
       CAST(COALESCE((SELECT n FROM pairs p WHERE p._id = t._id), 0) AS INTEGER) AS n_overlap,
       (SELECT COUNT(DISTINCT type) FROM f WHERE f._id = t._id
         AND type IN ('person', 'amount', 'date', 'account', 'phone', 'org')) = 6 AS all_types
FROM transcripts t
