-- Distinct raw deals per long pipeline label and stage label.
SELECT rtrim(ds.pipeline_label) AS deal_type, rtrim(ds.stage_label) AS stage_label, count(DISTINCT d.hs_object_id) AS deal_count
FROM raw_deals d JOIN deal_stages ds ON rtrim(d.dealstage) = rtrim(ds.stage_id)
WHERE rtrim(ds.pipeline_label) IN {long_labels}
GROUP BY 1, 2 ORDER BY 1, 2
