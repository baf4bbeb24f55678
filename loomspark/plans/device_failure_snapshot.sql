-- Per device: snapshot at the first failure day (else the last day) with counter summaries.
WITH d AS (SELECT DISTINCT * FROM device_days),
cut AS (
  SELECT device, COALESCE(MIN(CASE WHEN failure = 1 THEN date END), MAX(date)) AS obs_date,
         MAX(CASE WHEN failure = 1 THEN 1 ELSE 0 END) AS label, MIN(date) AS first_date
  FROM d GROUP BY device),
h AS (SELECT d.*, cut.obs_date, cut.label, cut.first_date FROM d JOIN cut USING (device) WHERE d.date <= cut.obs_date),
g AS (
  SELECT device, obs_date, CAST(MAX(label) AS INTEGER) AS label, COUNT(*) AS n_days,
         CAST(MAX(obs_date) - MAX(first_date) AS INTEGER) AS age_days,
         MAX(CASE WHEN date = obs_date THEN attribute1 END) AS a1_latest, MIN(attribute1) AS a1_min, MAX(attribute1) AS a1_max,
         SUM(attribute1) AS a1_sum, AVG(attribute1) AS a1_mean, MEDIAN(attribute1) AS a1_median, STDDEV_POP(attribute1) AS a1_std,
         MAX(CASE WHEN date = obs_date THEN attribute2 END) AS a2_latest, MIN(attribute2) AS a2_min, MAX(attribute2) AS a2_max,
         SUM(attribute2) AS a2_sum, AVG(attribute2) AS a2_mean, MEDIAN(attribute2) AS a2_median, STDDEV_POP(attribute2) AS a2_std,
         MAX(CASE WHEN date = obs_date THEN attribute3 END) AS a3_latest, MIN(attribute3) AS a3_min, MAX(attribute3) AS a3_max,
         SUM(attribute3) AS a3_sum, AVG(attribute3) AS a3_mean, MEDIAN(attribute3) AS a3_median, STDDEV_POP(attribute3) AS a3_std,
         MAX(CASE WHEN date = obs_date THEN attribute4 END) AS a4_latest, MIN(attribute4) AS a4_min, MAX(attribute4) AS a4_max,
         SUM(attribute4) AS a4_sum, AVG(attribute4) AS a4_mean, MEDIAN(attribute4) AS a4_median, STDDEV_POP(attribute4) AS a4_std,
         MAX(CASE WHEN date = obs_date THEN attribute5 END) AS a5_latest, MIN(attribute5) AS a5_min, MAX(attribute5) AS a5_max,
         SUM(attribute5) AS a5_sum, AVG(attribute5) AS a5_mean, MEDIAN(attribute5) AS a5_median, STDDEV_POP(attribute5) AS a5_std,
         MAX(CASE WHEN date = obs_date THEN attribute6 END) AS a6_latest, MIN(attribute6) AS a6_min, MAX(attribute6) AS a6_max,
         SUM(attribute6) AS a6_sum, AVG(attribute6) AS a6_mean, MEDIAN(attribute6) AS a6_median, STDDEV_POP(attribute6) AS a6_std,
         MAX(CASE WHEN date = obs_date THEN attribute7 END) AS a7_latest, MIN(attribute7) AS a7_min, MAX(attribute7) AS a7_max,
         SUM(attribute7) AS a7_sum, AVG(attribute7) AS a7_mean, MEDIAN(attribute7) AS a7_median, STDDEV_POP(attribute7) AS a7_std,
         MAX(CASE WHEN date = obs_date THEN attribute8 END) AS a8_latest, MIN(attribute8) AS a8_min, MAX(attribute8) AS a8_max,
         SUM(attribute8) AS a8_sum, AVG(attribute8) AS a8_mean, MEDIAN(attribute8) AS a8_median, STDDEV_POP(attribute8) AS a8_std,
         MAX(CASE WHEN date = obs_date THEN attribute9 END) AS a9_latest, MIN(attribute9) AS a9_min, MAX(attribute9) AS a9_max,
         SUM(attribute9) AS a9_sum, AVG(attribute9) AS a9_mean, MEDIAN(attribute9) AS a9_median, STDDEV_POP(attribute9) AS a9_std
  FROM h GROUP BY device, obs_date)
SELECT device, obs_date, label, n_days, age_days,
  a1_latest, a1_min, a1_max, a1_sum, a1_mean, a1_median, a1_std,
  CASE WHEN a1_mean <> 0 THEN a1_std / a1_mean END AS a1_cv, CASE WHEN a1_max <> 0 THEN a1_latest / a1_max END AS a1_latest_over_max, CASE WHEN a1_mean <> 0 THEN a1_latest / a1_mean END AS a1_latest_over_mean,
  a2_latest, a2_min, a2_max, a2_sum, a2_mean, a2_median, a2_std,
  CASE WHEN a2_mean <> 0 THEN a2_std / a2_mean END AS a2_cv, CASE WHEN a2_max <> 0 THEN a2_latest / a2_max END AS a2_latest_over_max, CASE WHEN a2_mean <> 0 THEN a2_latest / a2_mean END AS a2_latest_over_mean,
  a3_latest, a3_min, a3_max, a3_sum, a3_mean, a3_median, a3_std,
  CASE WHEN a3_mean <> 0 THEN a3_std / a3_mean END AS a3_cv, CASE WHEN a3_max <> 0 THEN a3_latest / a3_max END AS a3_latest_over_max, CASE WHEN a3_mean <> 0 THEN a3_latest / a3_mean END AS a3_latest_over_mean,
  a4_latest, a4_min, a4_max, a4_sum, a4_mean, a4_median, a4_std,
  CASE WHEN a4_mean <> 0 THEN a4_std / a4_mean END AS a4_cv, CASE WHEN a4_max <> 0 THEN a4_latest / a4_max END AS a4_latest_over_max, CASE WHEN a4_mean <> 0 THEN a4_latest / a4_mean END AS a4_latest_over_mean,
  a5_latest, a5_min, a5_max, a5_sum, a5_mean, a5_median, a5_std,
  CASE WHEN a5_mean <> 0 THEN a5_std / a5_mean END AS a5_cv, CASE WHEN a5_max <> 0 THEN a5_latest / a5_max END AS a5_latest_over_max, CASE WHEN a5_mean <> 0 THEN a5_latest / a5_mean END AS a5_latest_over_mean,
  a6_latest, a6_min, a6_max, a6_sum, a6_mean, a6_median, a6_std,
  CASE WHEN a6_mean <> 0 THEN a6_std / a6_mean END AS a6_cv, CASE WHEN a6_max <> 0 THEN a6_latest / a6_max END AS a6_latest_over_max, CASE WHEN a6_mean <> 0 THEN a6_latest / a6_mean END AS a6_latest_over_mean,
  a7_latest, a7_min, a7_max, a7_sum, a7_mean, a7_median, a7_std,
  CASE WHEN a7_mean <> 0 THEN a7_std / a7_mean END AS a7_cv, CASE WHEN a7_max <> 0 THEN a7_latest / a7_max END AS a7_latest_over_max, CASE WHEN a7_mean <> 0 THEN a7_latest / a7_mean END AS a7_latest_over_mean,
  a8_latest, a8_min, a8_max, a8_sum, a8_mean, a8_median, a8_std,
  CASE WHEN a8_mean <> 0 THEN a8_std / a8_mean END AS a8_cv, CASE WHEN a8_max <> 0 THEN a8_latest / a8_max END AS a8_latest_over_max, CASE WHEN a8_mean <> 0 THEN a8_latest / a8_mean END AS a8_latest_over_mean,
  a9_latest, a9_min, a9_max, a9_sum, a9_mean, a9_median, a9_std,
  CASE WHEN a9_mean <> 0 THEN a9_std / a9_mean END AS a9_cv, CASE WHEN a9_max <> 0 THEN a9_latest / a9_max END AS a9_latest_over_max, CASE WHEN a9_mean <> 0 THEN a9_latest / a9_mean END AS a9_latest_over_mean
FROM g
