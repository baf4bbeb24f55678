-- Per member, purchases as known a week before the data end, and the amount spent in that week.
WITH e AS (SELECT max(created_date) AS e FROM card_txns),
p AS (
  SELECT user_id, created_date AS t, CASE WHEN isnan(amount_usd) THEN 0 ELSE amount_usd END AS a,
         e - INTERVAL 7 DAY AS r, e - INTERVAL 28 DAY AS q
  FROM card_txns, e WHERE transactions_state = 'COMPLETED' AND direction = 'OUTBOUND'),
g AS (
  SELECT user_id, count(*) FILTER (t <= r) AS n, sum(a) FILTER (t <= r) AS amount,
         count(*) FILTER (t <= r AND t > q) AS n_recent, coalesce(sum(a) FILTER (t <= r AND t > q), 0) AS amount_recent,
         count(*) FILTER (t <= q) AS n_prior, coalesce(sum(a) FILTER (t <= q), 0) AS amount_prior,
         min(t) FILTER (t <= r) AS t0, max(t) FILTER (t <= r) AS t1, coalesce(sum(a) FILTER (t > r), 0) AS next_week_amount
  FROM p GROUP BY user_id HAVING count(*) FILTER (t <= r) > 0),
m AS (
  SELECT *, CAST(floor(epoch_us(t1) / 86400000000.0 - epoch_us(t0) / 86400000000.0) AS INT) AS tenure_days,
         CAST((year(t1) - year(t0)) * 12 + month(t1) - month(t0) AS INT) AS raw FROM g),
k AS (SELECT *, raw - CASE WHEN t0 + to_months(raw) > t1 THEN 1 ELSE 0 END AS tenure_months FROM m)
SELECT user_id, n, amount, n_recent, amount_recent, tenure_days, tenure_months,
       n / nullif(tenure_months, 0) AS n_per_month, amount / nullif(tenure_months, 0) AS amount_per_month,
       n_recent / nullif(n_prior, 0) AS n_accel, amount_recent / nullif(amount_prior, 0) AS amount_accel,
       n_recent / 3 AS n_per_week, amount_recent / 3 AS amount_per_week, n_recent / n AS n_share,
       coalesce(amount_recent / nullif(amount, 0), 0) AS amount_share, amount / n AS amount_per_txn,
       coalesce(amount_recent / nullif(n_recent, 0), 0) AS amount_per_txn_recent, next_week_amount
FROM k
