-- Integrity counts of each link from ledger lines to a dimension.
SELECT 'ProductID->ProductCode' AS link, count(*) AS total_lines,
       count(*) FILTER (WHERE g.ProductID IS NULL) AS null_refs,
       count(*) FILTER (WHERE g.ProductID IS NOT NULL AND k.v IS NULL) AS orphan_refs,
       count(*) FILTER (WHERE k.v IS NOT NULL) AS matched_refs
FROM gl_lines g LEFT JOIN (SELECT DISTINCT rtrim(ProductCode) AS v FROM gl_products WHERE ProductCode IS NOT NULL) k ON rtrim(g.ProductID) = k.v
UNION ALL
SELECT 'CVProductID->CVProductID' AS link, count(*) AS total_lines,
       count(*) FILTER (WHERE g.CVProductID IS NULL) AS null_refs,
       count(*) FILTER (WHERE g.CVProductID IS NOT NULL AND k.v IS NULL) AS orphan_refs,
       count(*) FILTER (WHERE k.v IS NOT NULL) AS matched_refs
FROM gl_lines g LEFT JOIN (SELECT DISTINCT CVProductID AS v FROM gl_products WHERE CVProductID IS NOT NULL) k ON g.CVProductID = k.v
UNION ALL
SELECT 'CustomerID->CustomerCode' AS link, count(*) AS total_lines,
       count(*) FILTER (WHERE g.CustomerID IS NULL) AS null_refs,
       count(*) FILTER (WHERE g.CustomerID IS NOT NULL AND k.v IS NULL) AS orphan_refs,
       count(*) FILTER (WHERE k.v IS NOT NULL) AS matched_refs
FROM gl_lines g LEFT JOIN (SELECT DISTINCT rtrim(CustomerCode) AS v FROM gl_customers WHERE CustomerCode IS NOT NULL) k ON rtrim(g.CustomerID) = k.v
UNION ALL
SELECT 'CVCustomerID->CVCustomerID' AS link, count(*) AS total_lines,
       count(*) FILTER (WHERE g.CVCustomerID IS NULL) AS null_refs,
       count(*) FILTER (WHERE g.CVCustomerID IS NOT NULL AND k.v IS NULL) AS orphan_refs,
       count(*) FILTER (WHERE k.v IS NOT NULL) AS matched_refs
FROM gl_lines g LEFT JOIN (SELECT DISTINCT CVCustomerID AS v FROM gl_customers WHERE CVCustomerID IS NOT NULL) k ON g.CVCustomerID = k.v
UNION ALL
SELECT 'SubsidiaryID->SubsidiaryID' AS link, count(*) AS total_lines,
       count(*) FILTER (WHERE g.SubsidiaryID IS NULL) AS null_refs,
       count(*) FILTER (WHERE g.SubsidiaryID IS NOT NULL AND k.v IS NULL) AS orphan_refs,
       count(*) FILTER (WHERE k.v IS NOT NULL) AS matched_refs
FROM gl_lines g LEFT JOIN (SELECT DISTINCT SubsidiaryID AS v FROM subsidiaries WHERE SubsidiaryID IS NOT NULL) k ON g.SubsidiaryID = k.v
