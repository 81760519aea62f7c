-- Joined rows per deal type and stage pipeline label, orphans kept.
SELECT rtrim(d.cv_deal_type) AS cv_deal_type, rtrim(ds.pipeline_label) AS pipeline_label, count(*) AS cnt
FROM raw_deals d LEFT JOIN deal_stages ds ON rtrim(d.dealstage) = rtrim(ds.stage_id)
WHERE d.cv_deal_type IS NOT NULL GROUP BY 1, 2 ORDER BY 1, 2
