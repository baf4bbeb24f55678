-- Tokens of transcripts whose spans are all in range, edge punctuation stripped, tagged by the first entity holding their first character.
WITH ok AS (
  SELECT * FROM transcripts t
  WHERE NOT EXISTS (SELECT 1 FROM (SELECT unnest(t.entity) AS x) q
                    WHERE COALESCE(x.span[1] < 0 OR x.span[2] > length(t.text) OR x.span[1] >= x.span[2], true))),
starts AS (
  SELECT _id, text, entity, list_filter(range(0, length(text)), lambda p:
         NOT regexp_matches(substr(text, p + 1, 1), '^\s$') AND (p = 0 OR regexp_matches(substr(text, p, 1), '^\s$'))) AS st,
         regexp_extract_all(text, '\S+') AS toks FROM ok),
raw AS (SELECT _id, entity, unnest(st) AS s0, unnest(toks) AS tok FROM starts),
stripped AS (
  SELECT _id, entity, tok, regexp_replace(tok, '^[.,;:!?]+', '') AS lft, s0 FROM raw),
core AS (
  SELECT _id, entity, s0 + length(tok) - length(lft) AS s, regexp_replace(lft, '[.,;:!?]+$', '') AS token FROM stripped),
kept AS (
  SELECT *, row_number() OVER (PARTITION BY _id ORDER BY s) - 1 AS position FROM core WHERE token <> '')
SELECT _id, CAST(position AS INTEGER) AS position, token,
       COALESCE(list_filter(entity, lambda e: e.span[1] <= s AND s < e.span[2])[1].type, 'O') AS tag
FROM kept
