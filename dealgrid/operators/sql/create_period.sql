-- Creation date, month label and year of each cleaned deal.
SELECT DealID, CreatedAtUTC AS CreateDate, strftime(CreatedAtUTC, '%Y-%m') AS CreateMonth, year(CreatedAtUTC)::INTEGER AS CreateYear
FROM crm_deals
