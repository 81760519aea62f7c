-- Report name of each deal's membership tier.
SELECT DealID, {tier_name} AS BACMembershipTier FROM crm_deals
