-- Completed transactions per member and calendar month, up to three months before the latest transaction, summarised.
WITH o AS (SELECT max(created_date) - INTERVAL 3 MONTH AS obs FROM card_txns),
m AS (SELECT user_id, count(DISTINCT transaction_id) AS n FROM card_txns, o
      WHERE transactions_state = 'COMPLETED' AND created_date <= obs GROUP BY user_id, date_trunc('month', created_date)),
s AS (SELECT user_id, count(*) AS n_months, avg(n) AS mean, stddev_samp(n) AS std, quantile_cont(n, 0.25) AS p25,
             quantile_cont(n, 0.5) AS p50, quantile_cont(n, 0.75) AS p75, min(n) AS least_n, max(n) AS most_n FROM m GROUP BY user_id)
SELECT user_id, n_months, mean, std, p25, p50, p75, greatest(p25 - 1.5 * (p75 - p25), least_n) AS low,
       least(p75 + 1.5 * (p75 - p25), most_n) AS high
FROM s
