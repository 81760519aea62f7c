-- Display name of each in-scope stage's pipeline.
SELECT stage_id, pipeline_id, pipeline_label FROM ({stage_map})
