-- Exact figures the velocity report estimates: closed non-test deals per pipeline and outcome.
WITH closed AS (
  SELECT rtrim(Pipeline) AS pipeline_id,
         CASE WHEN IsClosedWon = 1 THEN 'won' WHEN IsClosedLost = 1 AND IsClosedWon = 0 THEN 'lost' END AS outcome,
         (CAST(CloseDate AS DATE) - CAST(CreatedAtUTC AS DATE)) AS days_to_close
  FROM crm_deals
  WHERE CloseDate IS NOT NULL AND Pipeline IS NOT NULL
    AND {not_test_deal})
SELECT c.pipeline_id, p.label AS pipeline_label, c.outcome, count(*) AS deal_count,
       quantile_disc(c.days_to_close, 0.5) AS median_days, quantile_disc(c.days_to_close, 0.9) AS p90_days,
       avg(c.days_to_close) AS mean_days
FROM closed c LEFT JOIN deal_pipelines p ON c.pipeline_id = rtrim(p.id)
WHERE c.outcome IS NOT NULL
GROUP BY c.pipeline_id, p.label, c.outcome
