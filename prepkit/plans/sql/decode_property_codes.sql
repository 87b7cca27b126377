SELECT id, parcelid,
    airconditioningdesc AS aircon, architecturalstyledesc AS architecture,
    buildingclassdesc AS building_class, heatingorsystemdesc AS heating,
    propertylandusedesc AS landuse, storydesc AS story, typeconstructiondesc AS construct_type,
    (list_count([p.airconditioningtypeid, p.architecturalstyletypeid, p.buildingclasstypeid,
                 p.heatingorsystemtypeid, p.propertylandusetypeid, p.storytypeid,
                 p.typeconstructiontypeid])
     - list_count([a.airconditioningtypeid, r.architecturalstyletypeid, b.buildingclasstypeid,
                   h.heatingorsystemtypeid, l.propertylandusetypeid, s.storytypeid,
                   t.typeconstructiontypeid]))::INTEGER AS unknown_codes
FROM properties_2017 p
LEFT JOIN airconditioningtype a ON a.airconditioningtypeid = p.airconditioningtypeid
LEFT JOIN architecturalstyletype r ON r.architecturalstyletypeid = p.architecturalstyletypeid
LEFT JOIN buildingclasstype b ON b.buildingclasstypeid = p.buildingclasstypeid
LEFT JOIN heatingorsystemtype h ON h.heatingorsystemtypeid = p.heatingorsystemtypeid
LEFT JOIN propertylandusetype l ON l.propertylandusetypeid = p.propertylandusetypeid
LEFT JOIN storytype s ON s.storytypeid = p.storytypeid
LEFT JOIN typeconstructiontype t ON t.typeconstructiontypeid = p.typeconstructiontypeid
