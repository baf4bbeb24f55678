-- State after each user frame: every slot the service's states have listed up to that turn,
-- with its first value in the latest of those states that lists it.
WITH t AS (
  SELECT dialogue_id, unnest(turns) AS turn, unnest(range(len(turns))) AS turn_idx FROM dialogues),
f AS (
  SELECT dialogue_id, CAST(turn_idx AS INTEGER) AS turn_idx, unnest(turn.frames) AS fr
  FROM t WHERE turn.speaker = 'USER'),
frames AS (SELECT dialogue_id, turn_idx, fr.service AS service, fr.state.slot_values AS sv FROM f),
listed AS (
  SELECT dialogue_id, turn_idx AS from_turn, service, x.slot AS slot, x."values"[1] AS value
  FROM (SELECT dialogue_id, turn_idx, service, unnest(COALESCE(sv, [])) AS x FROM frames))
SELECT fr.dialogue_id, fr.turn_idx, fr.service, l.slot, arg_max(l.value, l.from_turn) AS value
FROM frames fr JOIN listed l
  ON l.dialogue_id = fr.dialogue_id AND l.service = fr.service AND l.from_turn <= fr.turn_idx
GROUP BY fr.dialogue_id, fr.turn_idx, fr.service, l.slot
