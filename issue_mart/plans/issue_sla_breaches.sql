-- Only JSON objects of fields made for them count; members of another type are unknown.
WITH sla AS (
    SELECT v.issue, v.textvalue::JSON AS j
    FROM customfieldvalue v JOIN customfield f ON f.id = v.customfield
    WHERE f.customfieldtypekey = 'fieldtype:json' AND json_valid(v.textvalue) AND json_type(v.textvalue) = 'OBJECT'
),
typed AS (
    SELECT issue, CASE WHEN json_type(j, '$.breached') = 'BOOLEAN' THEN (j->>'$.breached')::BOOLEAN END AS breached,
        CASE WHEN json_type(j, '$.started') = 'VARCHAR' AND regexp_full_match(j->>'$.started', '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d')
            THEN date_trunc('month', try_cast(j->>'$.started' AS TIMESTAMP))::DATE END AS month
    FROM sla
)
SELECT p.id AS project_id, p.pkey, breached, month, count(*) AS entries, count(DISTINCT issue) AS issues
FROM typed JOIN issue i ON i.id = issue JOIN project p ON p.id = i.project GROUP BY ALL
