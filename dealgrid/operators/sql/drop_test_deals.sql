-- Cleaned deals that are named and carry no test marker.
SELECT DealID, DealName FROM crm_deals WHERE {not_test_deal}
