-- Every transaction with every property record of its parcel.
SELECT *, abs(logerror) AS abs_error, 2022 - yearbuilt AS age,
    CASE WHEN logerror >= 0 THEN 'positive' WHEN logerror < 0 THEN 'negative' END AS error_sign,
    CASE fips WHEN 6037 THEN 'LA County' WHEN 6059 THEN 'Orange County'
              WHEN 6111 THEN 'Ventura County' END AS county
FROM $transaction_rows JOIN $property_rows USING (parcelid)
