-- Probability-weighted value and fee of each cleaned deal.
SELECT DealID, CAST(EstimatedValue * DealStageProbability AS DECIMAL(24, 6)) AS ExpectedWeightedValue,
       CAST(SuccessFee * DealStageProbability AS DECIMAL(24, 6)) AS ProbabilityExpectedFeeRevenue
FROM crm_deals
