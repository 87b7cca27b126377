FROM (SELECT city, unnest([zip_1, zip_2, zip_3, zip_4, zip_5, zip_6, zip_7, zip_8]) AS regionidzip
      FROM city_zips)
WHERE city IS NOT NULL AND NOT isnan(regionidzip)
