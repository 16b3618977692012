-- Numeric value of each normalised reading, -9999.0 when the text is not a number.
-- with: scada_ingest
SELECT message_id, item_index, tag_value,
       CASE WHEN regexp_full_match(tag_value, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*') THEN CAST(trim(tag_value) AS DOUBLE)
            WHEN regexp_full_match(tag_value, '\s*[+-]?NaN\s*') THEN 'NaN'::DOUBLE
            WHEN regexp_full_match(tag_value, '\s*-Infinity\s*') THEN '-Infinity'::DOUBLE
            WHEN regexp_full_match(tag_value, '\s*\+?Infinity\s*') THEN 'Infinity'::DOUBLE
            ELSE -9999.0 END AS value
FROM scada_ingest
