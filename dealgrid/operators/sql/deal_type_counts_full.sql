-- Full-extract rows per non-NULL deal type, largest first.
SELECT rtrim(cv_deal_type) AS cv_deal_type, count(*) AS deal_count FROM raw_deals
WHERE cv_deal_type IS NOT NULL GROUP BY rtrim(cv_deal_type) ORDER BY deal_count DESC
