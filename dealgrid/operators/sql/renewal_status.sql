-- Renewal ageing of each cleaned deal as of the report date.
SELECT DealID, (BACRenewalDate - DATE '2026-07-01')::INTEGER AS DaysUntilRenewal,
       CASE WHEN BACRenewalDate IS NULL THEN 'No Renewal Date'
            WHEN BACRenewalDate - DATE '2026-07-01' < 0 THEN 'Past Due'
            WHEN BACRenewalDate - DATE '2026-07-01' <= {renewal_window} THEN 'Within 90 Days'
            ELSE 'Active' END AS RenewalStatus,
       (DATE '2026-07-01' - BACMembershipStartDate)::INTEGER AS DaysAsMember
FROM crm_deals
