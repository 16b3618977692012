-- Measurement window statistics of the allow-listed measurement names.
-- with: measurement_window_stats
SELECT * FROM measurement_window_stats
WHERE stream_name IN ('IRRADIATION', 'AMBIENT_TEMPERATURE', 'MODULE_TEMPERATURE', 'WINDSPEED',
    'HUMIDITY', 'RAIN', 'SOLAR_STATUS', 'ACTIVE_POWER', 'CURRENT', 'AC_VOLTAGE', 'APPARENT_POWER',
    'DAILY_YIELD', 'TOTAL_YIELD', 'DC_CURRENT', 'DC_POWER', 'DC_VOLTAGE', 'WATT_TOTAL',
    'Wh_DELIVERED', 'Wh_RECEIVED', 'VOLTAGE', 'POWER')
