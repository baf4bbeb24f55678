-- Exact-span scores of gold spans against a copy with a seeded one-character shift of about a tenth of them.
WITH gold AS (
  SELECT DISTINCT _id, x.span[1] AS start, x.span[2] AS "end", x.type AS type
  FROM (SELECT _id, unnest(entity) AS x FROM transcripts)),
h AS (
  SELECT *, ('0x' || substr(md5(concat_ws(':', '42', _id, COALESCE(CAST(start AS VARCHAR), ''),
         COALESCE(CAST("end" AS VARCHAR), ''), COALESCE(type, ''))), 1, 8))::UBIGINT / 4294967296.0 AS u FROM gold),
pred AS (
  SELECT DISTINCT _id, CASE WHEN u < 0.1 THEN start + 1 ELSE start END AS start,
         CASE WHEN u < 0.1 THEN "end" + 1 ELSE "end" END AS "end", type FROM h),
b AS (
  SELECT COALESCE(g.type, p.type) AS type, g._id IS NOT NULL AS in_g, p._id IS NOT NULL AS in_p
  FROM gold g FULL JOIN pred p ON g._id = p._id AND g.start = p.start AND g."end" = p."end" AND g.type = p.type),
c AS (
  SELECT type, COUNT(*) FILTER (WHERE in_g AND in_p) AS tp, COUNT(*) FILTER (WHERE in_p) AS n_pred,
         COUNT(*) FILTER (WHERE in_g) AS n_gold FROM b GROUP BY type
  UNION ALL
  SELECT 'all', COUNT(*) FILTER (WHERE in_g AND in_p), COUNT(*) FILTER (WHERE in_p), COUNT(*) FILTER (WHERE in_g) FROM b),
r AS (
  SELECT type, tp, n_pred, n_gold, CASE WHEN n_pred > 0 THEN tp / n_pred END AS precision,
         CASE WHEN n_gold > 0 THEN tp / n_gold END AS recall FROM c)
SELECT type, tp, n_pred, n_gold, precision, recall,
       CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) END AS f1 FROM r
