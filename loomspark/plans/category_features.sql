-- Transactions of each member per value of five category columns, up to three months before the latest transaction.
WITH o AS (SELECT max(created_date) - INTERVAL 3 MONTH AS obs FROM card_txns),
t AS (SELECT card_txns.*, epoch_us(obs) - epoch_us(created_date) AS age FROM card_txns, o WHERE created_date <= obs),
l AS (SELECT *, 'transactions_type' AS category, transactions_type AS v FROM t
      UNION ALL SELECT *, 'transactions_state', transactions_state FROM t
      UNION ALL SELECT *, 'direction', direction FROM t
      UNION ALL SELECT *, 'ea_cardholderpresence', ea_cardholderpresence FROM t
      UNION ALL SELECT *, 'ea_merchant_country', ea_merchant_country FROM t)
SELECT user_id, category, coalesce(v, 'missing') AS value, count(DISTINCT transaction_id) AS n_txn, sum(amount_usd) AS amt_sum,
       avg(amount_usd) AS amt_mean, max(amount_usd) AS amt_max, CAST(min(age) // 86400000000 AS INT) AS days_since_last
FROM l GROUP BY user_id, category, coalesce(v, 'missing')
