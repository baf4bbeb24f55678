-- Answers that a model's raw scores make certain enough.
WITH s AS (SELECT DISTINCT * FROM turn_scores),
ok AS (
  SELECT *, len(logits) > 0 AND len(list_filter(logits, lambda x: x IS NULL OR isnan(x))) = 0 AS a,
         len(end_logits) > 0 AND len(list_filter(end_logits, lambda x: x IS NULL OR isnan(x))) = 0 AS b FROM s),
d AS (
  SELECT *, list_position(logits, list_max(logits)) AS i, list_position(end_logits, list_max(end_logits)) AS j,
         exp(list_max(logits)) / list_sum(list_transform(logits, lambda x: exp(x))) AS p,
         exp(list_max(end_logits)) / list_sum(list_transform(end_logits, lambda x: exp(x))) AS q,
         1 / (1 + exp(-logits[1])) AS o
  FROM ok WHERE a)
SELECT dialogue_id, turn_idx, service, task, slot, options[i] AS value, p AS prob
FROM d WHERE len(logits) = len(options) AND (task = 'intent' OR task = 'categorical' AND i > 1 AND p >= 0.8)
UNION ALL
SELECT dialogue_id, turn_idx, service, task, slot, array_to_string(options[i:j], ' '), sqrt(p * q)
FROM d WHERE task = 'free_form' AND b AND len(logits) = len(options) AND len(end_logits) = len(options) AND i <= j AND sqrt(p * q) >= 0.5
UNION ALL
SELECT dialogue_id, turn_idx, service, task, slot, options[1], o
FROM d WHERE task = 'requested' AND o >= 0.9 OR task = 'in_domain' AND o >= 0.85 OR task = 'cross_domain' AND o >= 0.9
