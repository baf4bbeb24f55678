-- Member attributes three months before the latest transaction; a month counts once its day, clipped to the month's end, is reached.
-- Members who joined later have a negative tenure, in whole months as well.
WITH o AS (SELECT max(created_date) - INTERVAL 3 MONTH AS obs FROM card_txns),
m AS (SELECT members.*, obs, lower(trim(city)) AS city_clean, datediff('month', created_date, obs) AS months,
             CASE WHEN birth_year BETWEEN 1900 AND year(obs) THEN birth_year END AS born FROM members, o),
c AS (SELECT city_clean FROM m GROUP BY city_clean HAVING count(*) >= 20)
SELECT user_id, born AS birth_year, year(obs) - born AS age,
       CASE WHEN created_date <= obs THEN months - CAST(created_date + to_months(CAST(months AS INT)) > obs AS INT)
            ELSE months + CAST(obs + to_months(CAST(-months AS INT)) > created_date AS INT) END AS tenure_months,
       city_clean, CASE WHEN city_clean IN (SELECT city_clean FROM c WHERE city_clean IS NOT NULL) THEN city_clean ELSE 'others' END AS city_pooled,
       plan, country, coalesce(attributes_notifications_marketing_push, -99) AS push,
       coalesce(attributes_notifications_marketing_email, -99) AS email
FROM m
