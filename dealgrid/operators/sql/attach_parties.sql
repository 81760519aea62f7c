-- Contact full name and company name of each cleaned deal.
SELECT d.DealID, concat(coalesce(c.FirstName, ''), ' ', coalesce(c.LastName, '')) AS ClientName, co.Name AS CompanyName
FROM crm_deals d LEFT JOIN crm_contacts c ON d.ContactID = c.ContactID LEFT JOIN crm_companies co ON d.CompanyID = co.CompanyID
