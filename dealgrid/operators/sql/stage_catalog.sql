-- Stages of the pipelines named by long label, as stored.
SELECT pipeline_label, stage_label, stage_id, display_order, probability, is_closed FROM deal_stages
WHERE rtrim(pipeline_label) IN {long_labels}
ORDER BY pipeline_label, display_order
