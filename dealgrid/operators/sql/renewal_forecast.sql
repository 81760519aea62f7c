-- Non-test deals renewing within twelve months of the report date, per renewal month and report tier.
SELECT strftime(BACRenewalDate, '%Y-%m') AS renewal_month, {tier_name} AS BACMembershipTier,
       count(*) AS deal_count, CAST(sum(TCV) AS DECIMAL(28, 2)) AS total_tcv
FROM crm_deals
WHERE {not_test_deal}
  AND BACRenewalDate >= DATE '2026-07-01' AND BACRenewalDate < DATE '2026-07-01' + INTERVAL 12 MONTH
GROUP BY 1, 2
