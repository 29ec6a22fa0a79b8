-- Values whose stored text equals an option id.
SELECT v.id, v.issue, v.customfield, o.id AS option_id, o.customfield AS option_field, o.customvalue,
       o.customfield = v.customfield AS own_field
FROM customfieldvalue v JOIN customfieldoption o ON v.stringvalue = CAST(o.id AS VARCHAR)
