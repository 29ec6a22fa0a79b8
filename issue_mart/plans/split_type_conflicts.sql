-- Defined-field values as doubles where the text is a plain number, else as text.
WITH t AS (
    SELECT v.id, x.value FROM customfieldvalue v
    JOIN customfield f ON f.id = v.customfield
    JOIN ($custom_value_text) x ON x.id = v.id
)
SELECT id,
       CASE WHEN regexp_full_match(value, '-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(value AS DOUBLE) END AS value,
       CASE WHEN value IS NOT NULL AND NOT regexp_full_match(value, '-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN value END AS value__v_text
FROM t
