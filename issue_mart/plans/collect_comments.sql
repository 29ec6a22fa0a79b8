-- Each issue's comments, author resolved, as one sorted array.
SELECT a.issueid AS id,
       list({'create_date': a.created, 'update_date': a.updated, 'auteur': u.lower_user_name, 'description': a.actionbody}
            ORDER BY a.created NULLS FIRST, a.updated NULLS FIRST, u.lower_user_name NULLS FIRST, a.actionbody NULLS FIRST) AS commentaires
FROM issueaction a LEFT JOIN app_user u ON u.user_key = a.author
GROUP BY a.issueid
