-- Each value row of a defined field, named, with its option label and text.
SELECT v.id, v.issue, f.cfname AS field, o.customvalue AS option, t.value
FROM customfieldvalue v
JOIN customfield f ON f.id = v.customfield
LEFT JOIN customfieldoption o ON v.stringvalue = CAST(o.id AS VARCHAR)
JOIN ($custom_value_text) t ON t.id = v.id
