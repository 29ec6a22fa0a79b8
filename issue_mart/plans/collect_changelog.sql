-- Each issue's change history as one sorted array.
SELECT g.issueid AS id,
       list({'date': g.created, 'auteur': u.lower_user_name, 'field': c.field, 'oldvalue': c.oldvalue,
             'oldstring': c.oldstring, 'newvalue': c.newvalue, 'newstring': c.newstring}
            ORDER BY g.created NULLS FIRST, u.lower_user_name NULLS FIRST, c.field NULLS FIRST, c.oldvalue NULLS FIRST,
                     c.oldstring NULLS FIRST, c.newvalue NULLS FIRST, c.newstring NULLS FIRST) AS changelog
FROM changegroup g JOIN changeitem c ON c.groupid = g.id
LEFT JOIN app_user u ON u.user_key = g.author
GROUP BY g.issueid
