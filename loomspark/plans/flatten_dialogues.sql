-- One row per user turn and frame: the last system utterance before the turn ('' if none), the
-- (slot, first value) OFFER actions of that system turn's first frame, the joined text, and the frame state.
WITH t AS (
  SELECT dialogue_id, unnest(turns) AS turn, unnest(range(len(turns))) AS turn_idx FROM dialogues),
c AS (
  SELECT dialogue_id, CAST(turn_idx AS INTEGER) AS turn_idx, turn,
         last_value(CASE WHEN turn.speaker = 'SYSTEM' THEN turn END IGNORE NULLS) OVER (
           PARTITION BY dialogue_id ORDER BY turn_idx ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS sys_turn
  FROM t),
f AS (
  SELECT dialogue_id, turn_idx, turn.utterance AS utterance, COALESCE(sys_turn.utterance, '') AS sys_utterance,
         COALESCE(list_transform(list_filter(sys_turn.frames[1].actions, lambda a: a.act = 'OFFER'),
                                 lambda a: {'slot': a.slot, 'value': a."values"[1]}), []) AS offers,
         unnest(turn.frames) AS fr, unnest(range(len(turn.frames))) AS frame_idx
  FROM c WHERE turn.speaker = 'USER')
SELECT dialogue_id, turn_idx, CAST(frame_idx AS INTEGER) AS frame_idx, fr.service AS service, utterance,
       sys_utterance, offers, 'sys: ' || sys_utterance || ' usr: ' || COALESCE(utterance, '') AS text,
       fr.state.active_intent AS active_intent, COALESCE(fr.state.requested_slots, []) AS requested_slots,
       COALESCE(fr.state.slot_values, []) AS slot_values
FROM f
