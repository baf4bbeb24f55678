-- Per user frame and slot of its service: context 8·required + 4·optional + 2·offered by the system for
-- the service in any earlier turn + listed in the service's latest earlier user state; label 1 when offered
-- or listed before, listed now, and not informed in this turn.
WITH t AS (
  SELECT dialogue_id, unnest(turns) AS turn, unnest(range(len(turns))) AS turn_idx FROM dialogues),
allf AS (
  SELECT dialogue_id, CAST(turn_idx AS INTEGER) AS turn_idx, turn.speaker AS speaker, unnest(turn.frames) AS fr,
         unnest(range(len(turn.frames))) AS frame_idx
  FROM t),
offers AS (
  SELECT DISTINCT dialogue_id, turn_idx, fr.service AS service, a.slot AS slot
  FROM (SELECT dialogue_id, turn_idx, fr, unnest(fr.actions) AS a FROM allf WHERE speaker = 'SYSTEM')
  WHERE a.act = 'OFFER'),
u AS (
  SELECT dialogue_id, turn_idx, CAST(frame_idx AS INTEGER) AS frame_idx, fr.service AS service,
         fr.state.active_intent AS intent, COALESCE(fr.state.slot_values, []) AS sv, COALESCE(fr.actions, []) AS acts,
         lag(COALESCE(fr.state.slot_values, [])) OVER (PARTITION BY dialogue_id, fr.service ORDER BY turn_idx, frame_idx)
           AS prev_sv
  FROM allf WHERE speaker = 'USER'),
s AS (SELECT service_name, unnest(slots).name AS slot FROM service_catalog),
i AS (SELECT service_name, unnest(intents) AS it FROM service_catalog),
g AS (
  SELECT u.*, s.slot,
         COALESCE(list_contains(i.it.required_slots, s.slot), false) AS req,
         COALESCE(list_contains(i.it.optional_slots, s.slot), false) AS opt,
         EXISTS (SELECT 1 FROM offers o WHERE o.dialogue_id = u.dialogue_id AND o.service = u.service
                 AND o.slot = s.slot AND o.turn_idx < u.turn_idx) AS offered,
         COALESCE(list_contains(list_transform(prev_sv, lambda x: x.slot), s.slot), false) AS in_prev,
         list_contains(list_transform(sv, lambda x: x.slot), s.slot) AS now,
         len(list_filter(acts, lambda a: a.act = 'INFORM' AND a.slot = s.slot)) > 0 AS informed
  FROM u JOIN s ON s.service_name = u.service
  LEFT JOIN i ON i.service_name = u.service AND i.it.name = u.intent)
SELECT dialogue_id, turn_idx, frame_idx, slot,
       CAST(8 * CAST(req AS INTEGER) + 4 * CAST(opt AS INTEGER) + 2 * CAST(offered AS INTEGER)
            + CAST(in_prev AS INTEGER) AS INTEGER) AS context,
       CAST((offered OR in_prev) AND now AND NOT informed AS INTEGER) AS label
FROM g
