-- The streamed current-state table equals the batch merge of both extracts.
WITH v AS (
  SELECT hs_object_id, dealname, dealstage, pipeline, cv_deal_type, hs_is_closed_won, amount, hubspot_owner_id,
         createdate, hs_lastmodifieddate, 0 AS src, TIMESTAMP '0001-01-01 00:00:00' AS x, false AS archived
  FROM raw_deals
  UNION ALL
  SELECT hs_object_id, dealname, dealstage, pipeline, cv_deal_type, hs_is_closed_won, amount, hubspot_owner_id,
         createdate, hs_lastmodifieddate, 1 AS src, extracted_at AS x, coalesce(archived, false) AS archived
  FROM raw_deal_updates),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY hs_object_id ORDER BY hs_lastmodifieddate DESC, src DESC, x DESC, archived DESC,
         dealname DESC NULLS LAST, dealstage DESC NULLS LAST, pipeline DESC NULLS LAST, cv_deal_type DESC NULLS LAST,
         hs_is_closed_won DESC NULLS LAST, amount DESC NULLS LAST, hubspot_owner_id DESC NULLS LAST, createdate DESC NULLS LAST) AS rn
  FROM v)
SELECT hs_object_id, dealname, dealstage, pipeline, cv_deal_type, hs_is_closed_won, amount, hubspot_owner_id,
       createdate, hs_lastmodifieddate
FROM ranked WHERE rn = 1 AND NOT archived
