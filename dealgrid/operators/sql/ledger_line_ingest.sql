-- Ledger fact: every line, trailing spaces removed from text.
SELECT GLLineID, GLDate, rtrim(GLDescription) AS GLDescription, rtrim(GLLineDescription) AS GLLineDescription, Amount,
       rtrim(CustomerID) AS CustomerID, CVCustomerID, rtrim(ProductID) AS ProductID, CVProductID, SubsidiaryID,
       TransactionTypeID, rtrim(SourceTransactionTypeID) AS SourceTransactionTypeID, rtrim(GLStatus) AS GLStatus,
       CAST(IsGLPosting AS INTEGER) AS IsGLPosting, LoadedAt
FROM gl_lines
