-- The stream's summaries equal those of a batch job.
-- with: point_stats
SELECT * FROM point_stats
