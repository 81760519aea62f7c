-- Subsidiaries whose names mark the advisory business.
SELECT SubsidiaryID, SubsidiaryName FROM subsidiaries
WHERE {subsidiary_scope}
