-- Keyed points of device records, one per non-NULL measure.
SELECT dev_id || '.' || measure AS key, time AS ts, value
FROM (UNPIVOT (SELECT dev_id, time, volts, amps, power_w, temp_c FROM device_records)
      ON volts, amps, power_w, temp_c INTO NAME measure VALUE value)
WHERE value IS NOT NULL
