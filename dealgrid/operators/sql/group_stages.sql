-- Cross-pipeline stage group and its order for each in-scope stage.
SELECT stage_id, StageGroup, StageGroupOrder FROM ({stage_map})
