-- First frame of each user turn, with the last system utterance before it and the
-- same service's intent in the previous user turn ('NONE' when absent).
WITH t AS (
  SELECT dialogue_id, unnest(turns) AS turn, unnest(range(len(turns))) AS turn_idx FROM dialogues),
c AS (
  SELECT dialogue_id, CAST(turn_idx AS INTEGER) AS turn_idx, turn.speaker AS speaker, turn.utterance AS utterance,
         turn.frames AS frames,
         last_value(CASE WHEN turn.speaker = 'SYSTEM' THEN turn.utterance END IGNORE NULLS) OVER (
           PARTITION BY dialogue_id ORDER BY turn_idx ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS sys_utt
  FROM t),
u AS (
  SELECT *, lag(frames) OVER (PARTITION BY dialogue_id ORDER BY turn_idx) AS prev_frames
  FROM c WHERE speaker = 'USER')
SELECT dialogue_id, turn_idx, frames[1].service AS service, COALESCE(sys_utt, '') AS sys_utterance, utterance,
       COALESCE(list_filter(COALESCE(prev_frames, []), lambda f: f.service = frames[1].service)[1].state.active_intent,
                'NONE') AS prev_intent,
       frames[1].state.active_intent AS active_intent
FROM u WHERE len(frames) > 0
