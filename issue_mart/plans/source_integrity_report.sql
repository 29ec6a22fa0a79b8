-- Rows breaking each referential or key rule of the source tables.
SELECT 'issue_project_missing' AS "check", count(*) AS violations FROM issue WHERE project IS NOT NULL AND project NOT IN (SELECT id FROM project)
UNION ALL SELECT 'issue_user_unknown', count(*) FROM (
    SELECT creator AS k FROM issue UNION ALL SELECT reporter FROM issue UNION ALL SELECT assignee FROM issue
) r WHERE k IS NOT NULL AND k NOT IN (SELECT user_key FROM app_user)
UNION ALL SELECT 'action_issue_missing', count(*) FROM issueaction WHERE issueid IS NOT NULL AND issueid NOT IN (SELECT id FROM issue)
UNION ALL SELECT 'label_issue_missing', count(*) FROM issuelabel WHERE issue IS NOT NULL AND issue NOT IN (SELECT id FROM issue)
UNION ALL SELECT 'value_issue_missing', count(*) FROM customfieldvalue WHERE issue IS NOT NULL AND issue NOT IN (SELECT id FROM issue)
UNION ALL SELECT 'group_issue_missing', count(*) FROM changegroup WHERE issueid IS NOT NULL AND issueid NOT IN (SELECT id FROM issue)
UNION ALL SELECT 'value_field_undefined', count(*) FROM customfieldvalue WHERE customfield IS NOT NULL AND customfield NOT IN (SELECT id FROM customfield)
UNION ALL SELECT 'item_group_missing', count(*) FROM changeitem WHERE groupid IS NOT NULL AND groupid NOT IN (SELECT id FROM changegroup)
UNION ALL SELECT 'action_repeated', count(id) - count(DISTINCT id) FROM issueaction
UNION ALL SELECT 'user_key_repeated', count(user_key) - count(DISTINCT user_key) FROM app_user
