-- Per field definition: value rows, distinct issues and filled rows.
SELECT f.id AS field_id, f.cfname,
       count(v.id) AS value_rows, count(DISTINCT v.issue) AS issues,
       count(CASE WHEN v.stringvalue IS NOT NULL OR v.numbervalue IS NOT NULL OR v.textvalue IS NOT NULL OR v.datevalue IS NOT NULL THEN 1 END) AS filled_rows
FROM customfield f LEFT JOIN customfieldvalue v ON v.customfield = f.id
GROUP BY f.id, f.cfname
