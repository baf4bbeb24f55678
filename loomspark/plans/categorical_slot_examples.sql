-- Per user frame and categorical slot: position of the slot's first gold value in
-- ['null'] + possible values (0 when absent), and 2·requested + offered in the last system turn's first frame.
WITH t AS (
  SELECT dialogue_id, unnest(turns) AS turn, unnest(range(len(turns))) AS turn_idx FROM dialogues),
c AS (
  SELECT dialogue_id, turn_idx, turn,
         last_value(CASE WHEN turn.speaker = 'SYSTEM' THEN turn END IGNORE NULLS) OVER (
           PARTITION BY dialogue_id ORDER BY turn_idx ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS sys_turn
  FROM t),
f AS (
  SELECT dialogue_id, CAST(turn_idx AS INTEGER) AS turn_idx, unnest(turn.frames) AS fr,
         unnest(range(len(turn.frames))) AS frame_idx,
         list_transform(list_filter(COALESCE(sys_turn.frames[1].actions, []), lambda a: a.act = 'OFFER'),
                        lambda a: a.slot) AS offered
  FROM c WHERE turn.speaker = 'USER'),
s AS (SELECT service_name, unnest(slots) AS sl FROM service_catalog)
SELECT f.dialogue_id, f.turn_idx, CAST(f.frame_idx AS INTEGER) AS frame_idx, s.sl.name AS slot,
       CAST(COALESCE(list_position(s.sl.possible_values,
            list_filter(COALESCE(fr.state.slot_values, []), lambda v: v.slot = s.sl.name)[1]."values"[1]), 0)
            AS INTEGER) AS label,
       CAST(2 * CAST(list_contains(COALESCE(fr.state.requested_slots, []), s.sl.name) AS INTEGER)
            + CAST(list_contains(offered, s.sl.name) AS INTEGER) AS INTEGER) AS context
FROM f JOIN s ON s.service_name = fr.service
WHERE s.sl.is_categorical
