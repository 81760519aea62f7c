-- Days in the current stage as of the report date.
SELECT DealID, TimeInCurrentStage AS StageEntryDate,
       (DATE '2026-07-01' - CAST(TimeInCurrentStage AS DATE))::INTEGER AS DaysInCurrentStage
FROM crm_deals
