-- The comment child table of the project's export, with sorted positions.
SELECT a.issueid AS id,
       row_number() OVER (PARTITION BY a.issueid ORDER BY a.created NULLS FIRST, a.updated NULLS FIRST, u.lower_user_name NULLS FIRST, a.actionbody NULLS FIRST) - 1 AS _list_idx,
       a.created AS create_date, a.updated AS update_date, u.lower_user_name AS auteur, a.actionbody AS description
FROM issueaction a JOIN ($project_filter) i ON i.id = a.issueid
LEFT JOIN app_user u ON u.user_key = a.author
