-- Per user frame and free-form slot: whitespace-token index of the first span's first and
-- last character, or the utterance's token count for both when the slot has no span.
WITH t AS (
  SELECT dialogue_id, unnest(turns) AS turn, unnest(range(len(turns))) AS turn_idx FROM dialogues),
f AS (
  SELECT dialogue_id, CAST(turn_idx AS INTEGER) AS turn_idx, COALESCE(turn.utterance, '') AS utt,
         unnest(turn.frames) AS fr, unnest(range(len(turn.frames))) AS frame_idx
  FROM t WHERE turn.speaker = 'USER'),
s AS (SELECT service_name, unnest(slots) AS sl FROM service_catalog),
j AS (
  SELECT f.*, s.sl.name AS slot,
         list_filter(COALESCE(fr.slots, []), lambda x: x.slot = s.sl.name)[1] AS sp
  FROM f JOIN s ON s.service_name = fr.service WHERE NOT s.sl.is_categorical)
SELECT dialogue_id, turn_idx, CAST(frame_idx AS INTEGER) AS frame_idx, slot,
       CAST(CASE WHEN sp IS NULL THEN len(regexp_extract_all(utt, '\S+'))
                 ELSE len(regexp_extract_all(substr(utt, 1, sp.start + 1), '\S+')) - 1 END AS INTEGER) AS start_token,
       CAST(CASE WHEN sp IS NULL THEN len(regexp_extract_all(utt, '\S+'))
                 ELSE len(regexp_extract_all(substr(utt, 1, sp.exclusive_end), '\S+')) - 1 END AS INTEGER) AS end_token
FROM j
