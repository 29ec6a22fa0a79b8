-- Child rows whose parent is missing, with the reason.
SELECT 'issueaction' AS source_table, id AS row_id, issueid AS parent_id, 'issue_missing' AS reason
FROM issueaction WHERE issueid NOT IN (SELECT id FROM issue)
UNION ALL SELECT 'issuelabel', NULL, issue, 'issue_missing' FROM issuelabel WHERE issue NOT IN (SELECT id FROM issue)
UNION ALL SELECT 'customfieldvalue', id, issue, 'issue_missing' FROM customfieldvalue WHERE issue NOT IN (SELECT id FROM issue)
UNION ALL SELECT 'customfieldvalue', id, customfield, 'field_undefined' FROM customfieldvalue WHERE customfield NOT IN (SELECT id FROM customfield)
UNION ALL SELECT 'changegroup', id, issueid, 'issue_missing' FROM changegroup WHERE issueid NOT IN (SELECT id FROM issue)
UNION ALL SELECT 'changeitem', id, groupid, 'group_missing' FROM changeitem WHERE groupid NOT IN (SELECT id FROM changegroup)
