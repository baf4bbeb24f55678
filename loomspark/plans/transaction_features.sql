-- Amounts, recency and frequency of completed transactions up to three months before the latest transaction.
WITH o AS (SELECT max(created_date) - INTERVAL 3 MONTH AS obs FROM card_txns),
t AS (SELECT card_txns.*, epoch_us(obs) - epoch_us(created_date) AS age FROM card_txns, o
      WHERE transactions_state = 'COMPLETED' AND created_date <= obs),
f AS (SELECT user_id, amount_usd, count(*) AS n FROM t WHERE amount_usd IS NOT NULL GROUP BY user_id, amount_usd),
often AS (SELECT user_id, avg(amount_usd) AS amt_mode FROM (
            SELECT *, max(n) OVER (PARTITION BY user_id) AS most FROM f) WHERE n = most GROUP BY user_id),
latest AS (SELECT user_id, amount_usd AS amt_last FROM t
           QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY created_date DESC, transaction_id DESC) = 1),
a AS (SELECT user_id, count(DISTINCT transaction_id) AS n_txn, min(amount_usd) AS amt_min, max(amount_usd) AS amt_max,
             avg(amount_usd) AS amt_mean, quantile_cont(amount_usd, 0.5) AS amt_median, stddev_samp(amount_usd) AS amt_std,
             min(age) AS newest, max(age) AS oldest FROM t GROUP BY user_id)
SELECT user_id, n_txn, amt_min, amt_max, amt_mean, amt_median, amt_std, amt_last, amt_mode,
       CAST(newest // 86400000000 AS INT) AS days_since_last, CAST(oldest // 86400000000 AS INT) AS days_since_first,
       amt_last / nullif(amt_mean, 0) AS last_over_mean, amt_last / nullif(amt_median, 0) AS last_over_median,
       amt_last / nullif(amt_max, 0) AS last_over_max
FROM a JOIN latest USING (user_id) LEFT JOIN often USING (user_id)
