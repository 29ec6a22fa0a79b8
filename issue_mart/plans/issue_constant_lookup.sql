-- Each issue's type, status, priority, resolution and security level names.
SELECT i.id, it.pname AS type_tache, it.pstyle AS sous_type_tache, st.pname AS status_tache,
       pr.pname AS type_urgence, i.priority AS priorite, rs.pname AS resolution, sl.name AS niveau_securite
FROM issue i
LEFT JOIN issueconstant it ON it.kind = 'issuetype' AND it.id = i.issuetype
LEFT JOIN issueconstant st ON st.kind = 'issuestatus' AND st.id = i.issuestatus
LEFT JOIN issueconstant pr ON pr.kind = 'priority' AND pr.id = i.priority
LEFT JOIN issueconstant rs ON rs.kind = 'resolution' AND rs.id = i.resolution
LEFT JOIN schemeissuesecuritylevels sl ON sl.id = i.security
