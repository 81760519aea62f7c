-- Cleaned deals per non-NULL deal type, largest first.
SELECT rtrim(CVDealType) AS CVDealType, count(*) AS deal_count FROM crm_deals
WHERE CVDealType IS NOT NULL GROUP BY rtrim(CVDealType) ORDER BY deal_count DESC
