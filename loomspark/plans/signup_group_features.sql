-- Per sign-up, how common its categories and pairs of them are, and its groups' mean and spread of funnel times.
WITH f AS (
  SELECT CAST(id AS BIGINT) AS id, city_name, COALESCE(signup_os, 'missing') AS signup_os, signup_channel,
         CAST(TRY_STRPTIME(TRIM(bgc_date), '%m/%d/%y') AS DATE) - CAST(TRY_STRPTIME(TRIM(signup_date), '%m/%d/%y') AS DATE) AS bgc,
         CAST(TRY_STRPTIME(TRIM(vehicle_added_date), '%m/%d/%y') AS DATE) - CAST(TRY_STRPTIME(TRIM(signup_date), '%m/%d/%y') AS DATE) AS vehicle
  FROM driver_signups)
SELECT id,
       count(*) OVER city AS n_city, count(*) OVER os AS n_os, count(*) OVER channel AS n_channel,
       count(*) OVER (PARTITION BY city_name, signup_os) AS n_city_os,
       count(*) OVER (PARTITION BY city_name, signup_channel) AS n_city_channel,
       count(*) OVER (PARTITION BY signup_os, signup_channel) AS n_os_channel,
       avg(bgc) OVER city AS mean_bgc_city, stddev_samp(bgc) OVER city AS std_bgc_city,
       avg(vehicle) OVER city AS mean_vehicle_city, stddev_samp(vehicle) OVER city AS std_vehicle_city,
       avg(bgc) OVER os AS mean_bgc_os, stddev_samp(bgc) OVER os AS std_bgc_os,
       avg(vehicle) OVER os AS mean_vehicle_os, stddev_samp(vehicle) OVER os AS std_vehicle_os,
       avg(bgc) OVER channel AS mean_bgc_channel, stddev_samp(bgc) OVER channel AS std_bgc_channel,
       avg(vehicle) OVER channel AS mean_vehicle_channel, stddev_samp(vehicle) OVER channel AS std_vehicle_channel
FROM f
WINDOW city AS (PARTITION BY city_name), os AS (PARTITION BY signup_os), channel AS (PARTITION BY signup_channel)
