SELECT id, logerror, heating, aircon, basementsqft, garagecarcnt, garagetotalsqft, poolcnt, unitcnt,
    values_present, columns_kept
FROM $cleaned_homes
