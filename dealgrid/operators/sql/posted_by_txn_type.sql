-- Posted in-scope lines and amount per transaction type.
SELECT TransactionTypeID, count(*) AS line_count, CAST(sum(Amount) AS DECIMAL(28, 2)) AS total_amount
FROM gl_lines WHERE SubsidiaryID IN (SELECT SubsidiaryID FROM subsidiaries WHERE {subsidiary_scope}) AND IsGLPosting = 1
GROUP BY TransactionTypeID ORDER BY total_amount DESC
