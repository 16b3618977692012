-- Longest-prefix rule of each distinct tag path and the asset / tag name it yields.
-- with: scada_explode
WITH tags AS (SELECT DISTINCT ta FROM scada_explode),
hits AS (
    SELECT t.ta, r.rule_id, r.strip_text,
           row_number() OVER (PARTITION BY t.ta ORDER BY length(r.match_prefix) DESC, r.rule_id) AS rk
    FROM tags t JOIN tag_rules r ON starts_with(t.ta, r.match_prefix)
), rest AS (
    SELECT ta, rule_id, regexp_replace(replace(ta, strip_text, ''), '\.+$', '') AS rest FROM hits WHERE rk = 1
)
SELECT t.ta, rest.rule_id, split_part(rest.rest, '.', 1) AS asset,
       CASE WHEN strpos(rest.rest, '.') > 0 THEN substr(rest.rest, strpos(rest.rest, '.') + 1) ELSE '' END AS tag_name
FROM tags t LEFT JOIN rest ON t.ta = rest.ta
