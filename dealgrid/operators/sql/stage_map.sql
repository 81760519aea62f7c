-- The report's stage map: display label, report stage name, order and stage group of each in-scope stage.
WITH scoped AS ({scope_stages})
SELECT {display_label} AS pipeline_label,
       pipeline_id, stage_id, is_closed, probability,
       display_order AS StageOrder,
       {stage_name} AS StageName,
       {group_name} AS StageGroup,
       {group_order} AS StageGroupOrder
FROM scoped
