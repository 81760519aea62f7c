-- Distinct cleaned deals whose own pipeline disagrees with their stage's pipeline.
SELECT rtrim(d.Pipeline) AS deal_pipeline, rtrim(ds.pipeline_id) AS stage_pipeline_id, count(DISTINCT d.DealID) AS deal_count
FROM crm_deals d JOIN deal_stages ds ON rtrim(d.DealStage) = rtrim(ds.stage_id)
WHERE d.Pipeline IS NULL OR rtrim(d.Pipeline) != rtrim(ds.pipeline_id)
GROUP BY 1, 2
