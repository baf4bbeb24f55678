-- Tracker quality of seeded, changed copies of the gold user frames against gold.  A draw is the first 8 hex
-- digits of md5('42:<dialogue>:<turn>:<frame>:<part>') over 2^32.  Frames with draw('frame') < 0.03 are
-- missing; draw('intent') < 0.10 sets the intent to 'NONE'; draw('requested') < 0.10 drops the first requested
-- slot; per slot, draw(slot, 'value') < 0.08 upper-cases its values and < 0.13 otherwise drops it.
WITH t AS (
  SELECT dialogue_id, unnest(turns) AS turn, unnest(range(len(turns))) AS turn_idx FROM dialogues),
gold AS (
  SELECT dialogue_id, CAST(turn_idx AS INTEGER) AS turn_idx, CAST(frame_idx AS INTEGER) AS frame_idx,
         fr.service AS service, fr.state.active_intent AS intent,
         COALESCE(fr.state.requested_slots, []) AS req, COALESCE(fr.state.slot_values, []) AS sv
  FROM (SELECT dialogue_id, turn_idx, unnest(turn.frames) AS fr, unnest(range(len(turn.frames))) AS frame_idx
        FROM t WHERE turn.speaker = 'USER')),
drawn AS (
  SELECT *, ('0x' || substr(md5('42:' || dialogue_id || ':' || turn_idx || ':' || frame_idx || ':frame'), 1, 8))::UBIGINT
              / 4294967296.0 AS d_frame,
            ('0x' || substr(md5('42:' || dialogue_id || ':' || turn_idx || ':' || frame_idx || ':intent'), 1, 8))::UBIGINT
              / 4294967296.0 AS d_intent,
            ('0x' || substr(md5('42:' || dialogue_id || ':' || turn_idx || ':' || frame_idx || ':requested'), 1, 8))::UBIGINT
              / 4294967296.0 AS d_req,
            list_transform(sv, lambda x: {'slot': x.slot, 'values': x."values",
              'd': ('0x' || substr(md5('42:' || dialogue_id || ':' || turn_idx || ':' || frame_idx || ':'
                                       || COALESCE(x.slot, '') || ':value'), 1, 8))::UBIGINT / 4294967296.0}) AS svd
  FROM gold),
pred AS (
  SELECT dialogue_id, turn_idx, service,
         CASE WHEN d_intent < 0.10 THEN 'NONE' ELSE intent END AS p_intent,
         CASE WHEN d_req < 0.10 THEN req[2:] ELSE req END AS p_req,
         list_concat(list_transform(list_filter(svd, lambda x: x.d >= 0.13), lambda x: {'slot': x.slot, 'values': x."values"}),
                     list_transform(list_filter(svd, lambda x: x.d < 0.08),
                                    lambda x: {'slot': x.slot, 'values': list_transform(x."values", lambda v: upper(v))}))
           AS p_sv
  FROM drawn WHERE d_frame >= 0.03),
cat AS (
  SELECT service_name, list(sl.name) AS categorical
  FROM (SELECT service_name, unnest(slots) AS sl FROM service_catalog) WHERE sl.is_categorical GROUP BY 1),
j AS (
  SELECT g.*, p.p_intent, COALESCE(p.p_req, []) AS p_req, COALESCE(p.p_sv, []) AS p_sv,
         COALESCE(c.categorical, []) AS categorical
  FROM gold g LEFT JOIN pred p ON p.dialogue_id = g.dialogue_id AND p.turn_idx = g.turn_idx AND p.service = g.service
  LEFT JOIN cat c ON c.service_name = g.service),
per AS (
  SELECT CAST(intent IS NOT DISTINCT FROM p_intent AS DOUBLE) AS intent_ok,
         len(list_filter(list_distinct(req), lambda r: list_contains(p_req, r))) AS tp,
         len(list_distinct(p_req)) AS n_pred, len(list_distinct(req)) AS n_gold,
         list_transform(sv, lambda g: CASE WHEN COALESCE(
             CASE WHEN list_contains(categorical, g.slot)
                  THEN len(list_filter(g."values", lambda v: lower(v) = lower(list_filter(p_sv, lambda p: p.slot = g.slot)[1]."values"[1]))) > 0
                  ELSE len(list_filter(g."values", lambda v: v = list_filter(p_sv, lambda p: p.slot = g.slot)[1]."values"[1])) > 0 END,
             false) THEN 1.0 ELSE 0.0 END) AS scores,
         len(list_filter(p_sv, lambda p: NOT list_contains(list_transform(sv, lambda g: g.slot), p.slot))) > 0 AS extra
  FROM j),
agg AS (
  SELECT count(*) AS n_frames, avg(intent_ok) AS intent_acc, sum(tp) AS tp, sum(n_pred) AS np, sum(n_gold) AS ng,
         avg(CASE WHEN len(scores) > 0 THEN list_sum(scores) / len(scores) END) AS average_goal,
         avg(CASE WHEN len(list_filter(scores, lambda s: s < 1.0)) = 0 AND NOT extra THEN 1.0 ELSE 0.0 END) AS joint_goal
  FROM per),
pr AS (
  SELECT *, CASE WHEN np = 0 THEN 1.0 ELSE tp / np END AS p, CASE WHEN ng = 0 THEN 1.0 ELSE tp / ng END AS r FROM agg)
SELECT CAST(n_frames AS BIGINT) AS n_frames, intent_acc,
       CASE WHEN p + r > 0 THEN 2 * p * r / (p + r) ELSE 0.0 END AS req_f1, average_goal, joint_goal
FROM pr
