-- Cleaned deals per pipeline id, NULL kept.
SELECT rtrim(Pipeline) AS Pipeline, count(*) AS deal_count FROM crm_deals GROUP BY rtrim(Pipeline) ORDER BY deal_count DESC
