-- Full-extract rows per pipeline id, NULL kept.
SELECT rtrim(pipeline) AS pipeline, count(*) AS deal_count FROM raw_deals GROUP BY rtrim(pipeline) ORDER BY deal_count DESC
