-- Rows and declared column counts of the twelve source tables.
SELECT 'project' AS table_name, count(*) AS row_count, 6 AS columns FROM project
UNION ALL SELECT 'issueconstant', count(*), 6 FROM issueconstant
UNION ALL SELECT 'schemeissuesecuritylevels', count(*), 4 FROM schemeissuesecuritylevels
UNION ALL SELECT 'customfield', count(*), 4 FROM customfield
UNION ALL SELECT 'customfieldoption', count(*), 5 FROM customfieldoption
UNION ALL SELECT 'app_user', count(*), 3 FROM app_user
UNION ALL SELECT 'issue', count(*), 19 FROM issue
UNION ALL SELECT 'issueaction', count(*), 7 FROM issueaction
UNION ALL SELECT 'issuelabel', count(*), 2 FROM issuelabel
UNION ALL SELECT 'customfieldvalue', count(*), 8 FROM customfieldvalue
UNION ALL SELECT 'changegroup', count(*), 4 FROM changegroup
UNION ALL SELECT 'changeitem', count(*), 8 FROM changeitem
