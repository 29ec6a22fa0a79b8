-- Clusters of issues connected by recorded links, by exhaustive reachability.
WITH RECURSIVE e AS (
    SELECT g.issueid AS a, TRY_CAST(c.newvalue AS BIGINT) AS b
    FROM changeitem c JOIN changegroup g ON g.id = c.groupid
    WHERE c.field = 'Link' AND regexp_full_match(c.newvalue, '[0-9]+')
),
ok AS (
    SELECT a, b FROM e
    WHERE a IN (SELECT id FROM issue) AND b IN (SELECT id FROM issue) AND a <> b
),
u AS (SELECT a, b FROM ok UNION SELECT b, a FROM ok),
r(v, w) AS (
    SELECT a, a FROM u
    UNION
    SELECT r.v, u.b FROM r JOIN u ON u.a = r.w
),
c AS (SELECT v, min(w) AS cluster FROM r GROUP BY v)
SELECT v AS issue, cluster, count(*) OVER (PARTITION BY cluster) AS size FROM c
