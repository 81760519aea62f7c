-- Rows, NULL keys, distinct keys and repeated keys of each audited key column.
SELECT 'gl_products' AS table_name, 'ProductCode' AS key_column, CAST(coalesce(sum(n), 0) AS BIGINT) AS row_count,
       CAST(coalesce(sum(n) FILTER (WHERE k IS NULL), 0) AS BIGINT) AS null_keys,
       count(k) AS distinct_keys, count(*) FILTER (WHERE k IS NOT NULL AND n >= 2) AS repeated_keys
FROM (SELECT rtrim(ProductCode) AS k, count(*) AS n FROM gl_products GROUP BY 1)
UNION ALL
SELECT 'gl_products' AS table_name, 'CVProductID' AS key_column, CAST(coalesce(sum(n), 0) AS BIGINT) AS row_count,
       CAST(coalesce(sum(n) FILTER (WHERE k IS NULL), 0) AS BIGINT) AS null_keys,
       count(k) AS distinct_keys, count(*) FILTER (WHERE k IS NOT NULL AND n >= 2) AS repeated_keys
FROM (SELECT CVProductID AS k, count(*) AS n FROM gl_products GROUP BY 1)
UNION ALL
SELECT 'gl_customers' AS table_name, 'CustomerCode' AS key_column, CAST(coalesce(sum(n), 0) AS BIGINT) AS row_count,
       CAST(coalesce(sum(n) FILTER (WHERE k IS NULL), 0) AS BIGINT) AS null_keys,
       count(k) AS distinct_keys, count(*) FILTER (WHERE k IS NOT NULL AND n >= 2) AS repeated_keys
FROM (SELECT rtrim(CustomerCode) AS k, count(*) AS n FROM gl_customers GROUP BY 1)
UNION ALL
SELECT 'gl_customers' AS table_name, 'CVCustomerID' AS key_column, CAST(coalesce(sum(n), 0) AS BIGINT) AS row_count,
       CAST(coalesce(sum(n) FILTER (WHERE k IS NULL), 0) AS BIGINT) AS null_keys,
       count(k) AS distinct_keys, count(*) FILTER (WHERE k IS NOT NULL AND n >= 2) AS repeated_keys
FROM (SELECT CVCustomerID AS k, count(*) AS n FROM gl_customers GROUP BY 1)
UNION ALL
SELECT 'crm_deals' AS table_name, 'DealID' AS key_column, CAST(coalesce(sum(n), 0) AS BIGINT) AS row_count,
       CAST(coalesce(sum(n) FILTER (WHERE k IS NULL), 0) AS BIGINT) AS null_keys,
       count(k) AS distinct_keys, count(*) FILTER (WHERE k IS NOT NULL AND n >= 2) AS repeated_keys
FROM (SELECT DealID AS k, count(*) AS n FROM crm_deals GROUP BY 1)
UNION ALL
SELECT 'crm_contacts' AS table_name, 'ContactID' AS key_column, CAST(coalesce(sum(n), 0) AS BIGINT) AS row_count,
       CAST(coalesce(sum(n) FILTER (WHERE k IS NULL), 0) AS BIGINT) AS null_keys,
       count(k) AS distinct_keys, count(*) FILTER (WHERE k IS NOT NULL AND n >= 2) AS repeated_keys
FROM (SELECT ContactID AS k, count(*) AS n FROM crm_contacts GROUP BY 1)
UNION ALL
SELECT 'crm_companies' AS table_name, 'CompanyID' AS key_column, CAST(coalesce(sum(n), 0) AS BIGINT) AS row_count,
       CAST(coalesce(sum(n) FILTER (WHERE k IS NULL), 0) AS BIGINT) AS null_keys,
       count(k) AS distinct_keys, count(*) FILTER (WHERE k IS NOT NULL AND n >= 2) AS repeated_keys
FROM (SELECT CompanyID AS k, count(*) AS n FROM crm_companies GROUP BY 1)
UNION ALL
SELECT 'deal_stages' AS table_name, 'stage_id' AS key_column, CAST(coalesce(sum(n), 0) AS BIGINT) AS row_count,
       CAST(coalesce(sum(n) FILTER (WHERE k IS NULL), 0) AS BIGINT) AS null_keys,
       count(k) AS distinct_keys, count(*) FILTER (WHERE k IS NOT NULL AND n >= 2) AS repeated_keys
FROM (SELECT rtrim(stage_id) AS k, count(*) AS n FROM deal_stages GROUP BY 1)
UNION ALL
SELECT 'deal_pipelines' AS table_name, 'id' AS key_column, CAST(coalesce(sum(n), 0) AS BIGINT) AS row_count,
       CAST(coalesce(sum(n) FILTER (WHERE k IS NULL), 0) AS BIGINT) AS null_keys,
       count(k) AS distinct_keys, count(*) FILTER (WHERE k IS NOT NULL AND n >= 2) AS repeated_keys
FROM (SELECT rtrim(id) AS k, count(*) AS n FROM deal_pipelines GROUP BY 1)
UNION ALL
SELECT 'subsidiaries' AS table_name, 'SubsidiaryID' AS key_column, CAST(coalesce(sum(n), 0) AS BIGINT) AS row_count,
       CAST(coalesce(sum(n) FILTER (WHERE k IS NULL), 0) AS BIGINT) AS null_keys,
       count(k) AS distinct_keys, count(*) FILTER (WHERE k IS NOT NULL AND n >= 2) AS repeated_keys
FROM (SELECT SubsidiaryID AS k, count(*) AS n FROM subsidiaries GROUP BY 1)
