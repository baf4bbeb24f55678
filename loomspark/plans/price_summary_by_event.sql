-- Prices per event name as delivered.
SELECT userevent, count(price) AS n, avg(price) AS mean, stddev_samp(price) AS std, min(price) AS min,
       quantile_cont(price, 0.25) AS p25, quantile_cont(price, 0.5) AS p50, quantile_cont(price, 0.75) AS p75, max(price) AS max
FROM shop_events GROUP BY userevent
