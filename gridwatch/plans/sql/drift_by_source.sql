-- Mean drift per tenant over messages with a parsed event time.
-- with: metric_messages_classified
SELECT source_key, avg(drift::DOUBLE) AS drift, count(*) AS messages
FROM metric_messages_classified WHERE NOT time_defaulted GROUP BY source_key
