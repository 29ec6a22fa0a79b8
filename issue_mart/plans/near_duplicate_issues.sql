-- Pairs of issues of one project whose summary word sets have Jaccard >= 0.8 (brute force).
WITH w AS (
    SELECT id, project, list_distinct(list_filter(regexp_split_to_array(lower(summary), '\s+'), lambda x: length(x) > 0)) AS words
    FROM issue
),
s AS (SELECT * FROM w WHERE len(words) >= 4)
SELECT a.id AS issue_a, b.id AS issue_b,
       len(list_intersect(a.words, b.words)) / (len(a.words) + len(b.words) - len(list_intersect(a.words, b.words)))::DOUBLE AS jaccard
FROM s a JOIN s b ON a.project = b.project AND a.id < b.id
WHERE len(list_intersect(a.words, b.words)) / (len(a.words) + len(b.words) - len(list_intersect(a.words, b.words)))::DOUBLE >= 0.8
