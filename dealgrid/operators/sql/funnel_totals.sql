-- Distinct raw deals per long pipeline label over all its stages.
SELECT rtrim(ds.pipeline_label) AS deal_type, count(DISTINCT d.hs_object_id) AS total_deals
FROM raw_deals d JOIN deal_stages ds ON rtrim(d.dealstage) = rtrim(ds.stage_id)
WHERE rtrim(ds.pipeline_label) IN {long_labels}
GROUP BY 1 ORDER BY total_deals DESC
