-- Measurement window statistics with the yyyyMMdd day of the window end.
-- with: measurement_window_stats
SELECT *, strftime(ts_end, '%Y%m%d') AS day FROM measurement_window_stats
