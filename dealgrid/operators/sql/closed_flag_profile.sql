-- Distinct closed flag, probability and label triples.
SELECT DISTINCT is_closed, probability, rtrim(stage_label) AS stage_label FROM deal_stages
WHERE is_closed IS NOT NULL ORDER BY is_closed, probability NULLS FIRST
