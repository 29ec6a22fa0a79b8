-- The custom field child table of the project's export, with sorted positions.
SELECT v.issue AS id,
       row_number() OVER (PARTITION BY v.issue ORDER BY v.field NULLS FIRST, v.option NULLS FIRST, v.value NULLS FIRST) - 1 AS _list_idx,
       v.field, v.option, v.value
FROM ($custom_field_values) v JOIN ($project_filter) i ON i.id = v.issue
