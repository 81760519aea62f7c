-- Raw deal rows whose stage resolves to no stage row.
SELECT d.* FROM raw_deals d
WHERE d.dealstage IS NULL OR NOT EXISTS (SELECT 1 FROM deal_stages ds WHERE rtrim(ds.stage_id) = rtrim(d.dealstage))
