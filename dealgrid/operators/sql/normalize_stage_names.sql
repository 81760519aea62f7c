-- Report stage name and order of each in-scope stage.
SELECT stage_id, StageName, StageOrder FROM ({stage_map})
