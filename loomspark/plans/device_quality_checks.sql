-- Violation counts of the device telemetry's constraints, one row per check.
WITH d AS (SELECT * FROM device_days),
ff AS (SELECT device, MIN(date) AS fail FROM d WHERE failure = 1 GROUP BY device)
SELECT 'duplicate_device_date' AS "check", CAST(COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT device, date FROM d)) AS BIGINT) AS violations FROM d
UNION ALL SELECT 'attribute7_ne_attribute8', COUNT(*) FROM d WHERE attribute7 IS NOT NULL AND attribute8 IS NOT NULL AND attribute7 <> attribute8
UNION ALL SELECT 'null_attribute', COUNT(*) FROM d WHERE attribute1 IS NULL OR attribute2 IS NULL OR attribute3 IS NULL OR attribute4 IS NULL
  OR attribute5 IS NULL OR attribute6 IS NULL OR attribute7 IS NULL OR attribute8 IS NULL OR attribute9 IS NULL
UNION ALL SELECT 'negative_attribute', COUNT(*) FROM d WHERE attribute1 < 0 OR attribute2 < 0 OR attribute3 < 0 OR attribute4 < 0
  OR attribute5 < 0 OR attribute6 < 0 OR attribute7 < 0 OR attribute8 < 0 OR attribute9 < 0
UNION ALL SELECT 'rows_after_failure', COUNT(*) FROM d JOIN ff USING (device) WHERE d.date > ff.fail
UNION ALL SELECT 'failure_not_0_1', COUNT(*) FROM d WHERE failure IS NULL OR failure NOT IN (0, 1)
