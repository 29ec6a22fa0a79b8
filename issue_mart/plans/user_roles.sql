-- Each issue's creator, reporter and assignee resolved to user names.
SELECT i.id, uc.lower_user_name AS createur, ur.lower_user_name AS rapporteur, ua.lower_user_name AS responsable
FROM issue i
LEFT JOIN app_user uc ON uc.user_key = i.creator
LEFT JOIN app_user ur ON ur.user_key = i.reporter
LEFT JOIN app_user ua ON ua.user_key = i.assignee
