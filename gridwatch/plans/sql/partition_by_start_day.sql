-- Measurement window statistics with the yyyyMMdd day of the window start.
-- with: measurement_window_stats
SELECT *, strftime(ts, '%Y%m%d') AS day FROM measurement_window_stats
