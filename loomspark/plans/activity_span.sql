-- First and last transaction, number of rows and of failed ones per account, and whether it is a known member.
SELECT user_id, min(created_date) AS first_time, max(created_date) AS last_time, count(*) AS n_txn,
       count(*) FILTER (WHERE transactions_state IN ('DECLINED', 'FAILED')) AS n_bad,
       user_id IN (SELECT user_id FROM members) AS known
FROM card_txns GROUP BY user_id
