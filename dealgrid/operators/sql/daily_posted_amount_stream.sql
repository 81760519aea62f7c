-- Daily posted totals of distinct ledger lines loaded within seven days of their date.
WITH lines AS (SELECT DISTINCT GLLineID, GLDate, Amount, IsGLPosting, LoadedAt FROM gl_lines)
SELECT GLDate, count(*) AS line_count, CAST(sum(Amount) AS DECIMAL(28, 2)) AS total_amount FROM lines
WHERE IsGLPosting = 1 AND LoadedAt <= CAST(GLDate AS TIMESTAMP) + INTERVAL {late_days} DAY
GROUP BY GLDate
