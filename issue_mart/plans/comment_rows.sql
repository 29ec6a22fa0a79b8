-- Every stored comment row with its author's name.
SELECT a.id, a.issueid, a.created, a.updated, a.author, u.lower_user_name AS auteur, a.actionbody
FROM issueaction a LEFT JOIN app_user u ON u.user_key = a.author
