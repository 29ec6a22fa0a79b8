-- Each issue's labels as one sorted array, repeats and NULLs kept.
SELECT issue AS id, list(label ORDER BY label NULLS FIRST) AS etiquettes FROM issuelabel GROUP BY issue
