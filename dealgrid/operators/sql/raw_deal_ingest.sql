-- Bronze raw deals: every row, trailing spaces removed from text.
SELECT hs_object_id, rtrim(dealname) AS dealname, rtrim(dealstage) AS dealstage, rtrim(pipeline) AS pipeline,
       rtrim(cv_deal_type) AS cv_deal_type, rtrim(hs_is_closed_won) AS hs_is_closed_won, rtrim(amount) AS amount,
       rtrim(hubspot_owner_id) AS hubspot_owner_id, createdate, hs_lastmodifieddate
FROM raw_deals
