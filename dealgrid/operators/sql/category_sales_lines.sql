-- Sales lines of in-category products with all line and product columns.
SELECT g.*, p.CVProductID AS dim_CVProductID, p.ProductCode, p.ProductName, p.ShortName, p.DepartmentName,
       p.ProductSubCategoryName, p.ProductClassName, p.SubsidiaryName, p.JourneyTypeName, p.IsActive
FROM gl_lines g JOIN gl_products p ON g.CVProductID = p.CVProductID
WHERE g.SourceTransactionTypeID IN {sales_types} AND p.ProductSubCategoryName = {target_subcategory}
