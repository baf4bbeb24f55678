-- Token predictions (entity-tagged tokens, seeded scores) merged when same-type neighbours are one character apart.
WITH ok AS (
  SELECT * FROM transcripts t
  WHERE NOT EXISTS (SELECT 1 FROM (SELECT unnest(t.entity) AS x) q
                    WHERE COALESCE(x.span[1] < 0 OR x.span[2] > length(t.text) OR x.span[1] >= x.span[2], true))),
starts AS (
  SELECT _id, text, entity, list_filter(range(0, length(text)), lambda p:
         NOT regexp_matches(substr(text, p + 1, 1), '^\s$') AND (p = 0 OR regexp_matches(substr(text, p, 1), '^\s$'))) AS st,
         regexp_extract_all(text, '\S+') AS toks FROM ok),
raw AS (SELECT _id, entity, unnest(st) AS s0, unnest(toks) AS tok FROM starts),
stripped AS (SELECT _id, entity, tok, regexp_replace(tok, '^[.,;:!?]+', '') AS lft, s0 FROM raw),
core AS (SELECT _id, entity, s0 + length(tok) - length(lft) AS s, regexp_replace(lft, '[.,;:!?]+$', '') AS token FROM stripped),
tagged AS (
  SELECT _id, CAST(s AS INTEGER) AS start, CAST(s + length(token) AS INTEGER) AS "end",
         list_filter(entity, lambda e: e.span[1] <= s AND s < e.span[2])[1].type AS type
  FROM core WHERE token <> ''),
pred AS (
  SELECT *, ('0x' || substr(md5('42:' || _id || ':' || CAST(start AS VARCHAR)), 1, 8))::UBIGINT / 4294967296.0 AS score
  FROM tagged WHERE type IS NOT NULL),
lagged AS (
  SELECT *, lag(type) OVER w AS prev_type, lag("end") OVER w AS prev_end
  FROM pred WINDOW w AS (PARTITION BY _id ORDER BY start, "end")),
g AS (
  SELECT *, SUM(CASE WHEN prev_type IS NULL OR prev_type <> type OR prev_end <> start - 1
                     THEN 1 ELSE 0 END) OVER (PARTITION BY _id ORDER BY start, "end") AS grp
  FROM lagged)
SELECT _id, MIN(start) AS start, MAX("end") AS "end", MIN(type) AS type, MIN(score) AS score,
       CAST(COUNT(*) AS INTEGER) AS n_parts
FROM g GROUP BY _id, grp
