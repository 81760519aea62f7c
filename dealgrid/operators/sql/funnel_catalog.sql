-- Distinct pipelines of the stage export, by label.
SELECT DISTINCT rtrim(pipeline_id) AS pipeline_id, rtrim(pipeline_label) AS pipeline_label FROM deal_stages ORDER BY pipeline_label
