-- Notifications per member up to three months before the latest transaction; a repeated row counts once.
WITH o AS (SELECT max(created_date) - INTERVAL 3 MONTH AS obs FROM card_txns),
n AS (SELECT notices.*, epoch_us(obs) - epoch_us(created_date) AS age FROM notices, o WHERE created_date <= obs)
SELECT user_id, count(DISTINCT created_date) AS n_notices,
       count(DISTINCT created_date) FILTER (WHERE status = 'SENT') AS n_sent,
       count(DISTINCT created_date) FILTER (WHERE status = 'FAILED') AS n_failed,
       count(DISTINCT created_date) FILTER (WHERE channel = 'PUSH') AS n_push,
       count(DISTINCT created_date) FILTER (WHERE channel = 'EMAIL') AS n_email,
       count(DISTINCT created_date) FILTER (WHERE channel = 'SMS') AS n_sms,
       CAST(min(age) // 86400000000 AS INT) AS days_since_last, CAST(max(age) // 86400000000 AS INT) AS days_since_first
FROM n GROUP BY user_id
