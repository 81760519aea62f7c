-- Option entries of the looked-up property, any origin.
SELECT name AS property_name, origin, o.label AS option_label, o.value AS option_value,
       o.display_order AS display_order, o.hidden AS hidden
FROM (SELECT name, origin, unnest(options) AS o FROM property_catalog WHERE rtrim(name) = {lookup_property})
