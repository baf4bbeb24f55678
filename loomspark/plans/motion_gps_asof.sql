-- The latest position fix at or before each motion sample of a driver; among equal times the northernmost, then easternmost.
WITH m AS (SELECT driver_id, timestamp, row_number() OVER () AS sample FROM drive_samples WHERE acceleration_x IS NOT NULL),
g AS (SELECT driver_id, timestamp, latitude, longitude, raw_speed FROM drive_samples WHERE latitude IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY driver_id, timestamp ORDER BY latitude DESC, longitude DESC NULLS LAST) = 1)
SELECT m.driver_id, m.timestamp, g.timestamp AS gps_timestamp, latitude, longitude, raw_speed
FROM m ASOF LEFT JOIN g ON m.driver_id = g.driver_id AND m.timestamp >= g.timestamp
