-- Streamed incremental-extract rows per non-NULL deal type: the batch counts once the stream is drained.
SELECT rtrim(cv_deal_type) AS cv_deal_type, count(*) AS deal_count FROM raw_deal_updates
WHERE cv_deal_type IS NOT NULL GROUP BY rtrim(cv_deal_type) ORDER BY deal_count DESC
