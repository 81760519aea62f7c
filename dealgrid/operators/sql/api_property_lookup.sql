-- API property rows of the looked-up property.
SELECT * FROM property_catalog WHERE rtrim(name) = {lookup_property} AND origin = 'api'
