-- Per sign-up: parsed milestone dates, days between them, weekday, vehicle age and first-trip label.
WITH s AS (
  SELECT id, signup_os, signup_channel, city_name, vehicle_year, first_completed_date,
         CAST(TRY_STRPTIME(TRIM(signup_date), '%m/%d/%y') AS DATE) AS sd,
         CAST(TRY_STRPTIME(TRIM(bgc_date), '%m/%d/%y') AS DATE) AS bd,
         CAST(TRY_STRPTIME(TRIM(vehicle_added_date), '%m/%d/%y') AS DATE) AS vd
  FROM driver_signups)
SELECT CAST(id AS BIGINT) AS id, sd AS signup_date,
       CASE WHEN first_completed_date IS NOT NULL THEN 1 ELSE 0 END AS label,
       CAST(bd - sd AS INTEGER) AS days_signup_bgc, CAST(vd - sd AS INTEGER) AS days_signup_vehicle,
       CAST(vd - bd AS INTEGER) AS days_bgc_vehicle, CAST(isodow(sd) - 1 AS INTEGER) AS signup_weekday,
       CAST(NULLIF(vehicle_year, 0) AS INTEGER) AS vehicle_year, CAST(2016 - NULLIF(vehicle_year, 0) AS INTEGER) AS vehicle_age,
       CASE WHEN bd IS NOT NULL THEN 1 ELSE 0 END AS bgc_done, CASE WHEN vd IS NOT NULL THEN 1 ELSE 0 END AS vehicle_done,
       COALESCE(signup_os, 'missing') AS signup_os, signup_channel, city_name
FROM s
