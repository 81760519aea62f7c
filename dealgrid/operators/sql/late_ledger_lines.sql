-- Distinct ledger lines loaded more than seven days after the midnight starting their date.
SELECT DISTINCT *, (CAST(LoadedAt AS DATE) - GLDate)::INTEGER AS days_late FROM gl_lines
WHERE LoadedAt > CAST(GLDate AS TIMESTAMP) + INTERVAL {late_days} DAY
