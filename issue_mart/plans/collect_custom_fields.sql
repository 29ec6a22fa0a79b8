-- Each issue's custom values of defined fields as one sorted array.
SELECT issue AS id,
       list({'field': field, 'option': option, 'value': value}
            ORDER BY field NULLS FIRST, option NULLS FIRST, value NULLS FIRST) AS custom_fields
FROM ($custom_field_values) GROUP BY issue
