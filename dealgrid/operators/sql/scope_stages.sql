-- In-scope stages: advisory pipelines by raw label, trimmed stage labels, lost and exit stages removed.
SELECT stage_id, pipeline_id, pipeline_label, trim(stage_label) AS stage_label, display_order, probability, is_closed
FROM deal_stages
WHERE rtrim(pipeline_label) IN {advisory_raw_labels}
  AND trim(stage_label) NOT IN {excluded_stages}
