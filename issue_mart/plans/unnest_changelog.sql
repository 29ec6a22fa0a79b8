-- The change history child table of the project's export, with sorted positions.
SELECT g.issueid AS id,
       row_number() OVER (PARTITION BY g.issueid ORDER BY g.created NULLS FIRST, u.lower_user_name NULLS FIRST, c.field NULLS FIRST,
                          c.oldvalue NULLS FIRST, c.oldstring NULLS FIRST, c.newvalue NULLS FIRST, c.newstring NULLS FIRST) - 1 AS _list_idx,
       g.created AS date, u.lower_user_name AS auteur, c.field, c.oldvalue, c.oldstring, c.newvalue, c.newstring
FROM changegroup g JOIN changeitem c ON c.groupid = g.id JOIN ($project_filter) i ON i.id = g.issueid
LEFT JOIN app_user u ON u.user_key = g.author
