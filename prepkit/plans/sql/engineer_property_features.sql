WITH homes AS (
    SELECT *, NULL AS logerror, coalesce(airconditioningdesc, 'None') AS aircon,
        coalesce(heatingorsystemdesc, 'None') AS heating
    FROM $property_rows NATURAL LEFT JOIN airconditioningtype NATURAL LEFT JOIN heatingorsystemtype)
SELECT id, area, age, openness, tax_per_sqft, est_tax_rate, val_per_sqft,
    county, aircon, heating, home_size
FROM $home_features
