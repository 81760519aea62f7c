-- All subsidiaries by name.
SELECT * FROM subsidiaries ORDER BY SubsidiaryName NULLS FIRST
