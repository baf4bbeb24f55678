-- Each target slot of a user frame's service against each (slot, distinct value) in the latest earlier
-- user state of every other service.  Context 16·(source service framed in the previous user turn)
-- + 8·required + 4·optional + 2·(source slot listed in an earlier state of the own service) + 1; label 1 when
-- the value equals a current value of the target slot, case-blind and trimmed.
WITH t AS (
  SELECT dialogue_id, unnest(turns) AS turn, unnest(range(len(turns))) AS turn_idx FROM dialogues),
uf AS (
  SELECT dialogue_id, CAST(turn_idx AS INTEGER) AS turn_idx, fr.service AS service, fr.state.active_intent AS intent,
         COALESCE(fr.state.slot_values, []) AS sv
  FROM (SELECT dialogue_id, turn_idx, unnest(turn.frames) AS fr FROM t WHERE turn.speaker = 'USER')),
ut AS (
  SELECT dialogue_id, turn_idx, lag(turn_idx) OVER (PARTITION BY dialogue_id ORDER BY turn_idx) AS prev_turn
  FROM (SELECT DISTINCT dialogue_id, CAST(turn_idx AS INTEGER) AS turn_idx FROM t WHERE turn.speaker = 'USER')),
latest AS (
  SELECT f.dialogue_id, f.turn_idx, f.service, e.service AS source_service, max(e.turn_idx) AS src_turn
  FROM uf f JOIN uf e ON e.dialogue_id = f.dialogue_id AND e.service <> f.service AND e.turn_idx < f.turn_idx
  GROUP BY ALL),
src AS (
  SELECT l.dialogue_id, l.turn_idx, l.service, l.source_service, x.slot AS source_slot,
         unnest(list_distinct(x."values")) AS value
  FROM (SELECT l.*, unnest(e.sv) AS x FROM latest l
        JOIN uf e ON e.dialogue_id = l.dialogue_id AND e.service = l.source_service AND e.turn_idx = l.src_turn) l),
s AS (SELECT service_name, unnest(slots).name AS slot FROM service_catalog),
i AS (SELECT service_name, unnest(intents) AS it FROM service_catalog)
SELECT src.dialogue_id, src.turn_idx, s.slot, src.source_service, src.source_slot, src.value,
       CAST(16 * CAST(EXISTS (SELECT 1 FROM ut JOIN uf p ON p.dialogue_id = ut.dialogue_id AND p.turn_idx = ut.prev_turn
                              WHERE ut.dialogue_id = src.dialogue_id AND ut.turn_idx = src.turn_idx
                                AND p.service = src.source_service) AS INTEGER)
            + 8 * CAST(COALESCE(list_contains(i.it.required_slots, s.slot), false) AS INTEGER)
            + 4 * CAST(COALESCE(list_contains(i.it.optional_slots, s.slot), false) AS INTEGER)
            + 2 * CAST(EXISTS (SELECT 1 FROM uf h WHERE h.dialogue_id = src.dialogue_id AND h.service = src.service
                               AND h.turn_idx < src.turn_idx
                               AND list_contains(list_transform(h.sv, lambda x: x.slot), src.source_slot)) AS INTEGER)
            + 1 AS INTEGER) AS context,
       CAST(len(list_filter(COALESCE(list_filter(f.sv, lambda x: x.slot = s.slot)[1]."values", []),
                            lambda v: lower(trim(v)) = lower(trim(src.value)))) > 0 AS INTEGER) AS label
FROM src
JOIN uf f ON f.dialogue_id = src.dialogue_id AND f.turn_idx = src.turn_idx AND f.service = src.service
JOIN s ON s.service_name = src.service
LEFT JOIN i ON i.service_name = src.service AND i.it.name = f.intent
