WITH p AS (SELECT DISTINCT ID FROM panel_train), l AS (SELECT DISTINCT ID FROM panel_labels)
SELECT coalesce(p.ID, l.ID) AS ID, CASE WHEN l.ID IS NULL THEN 'unlabeled' ELSE 'orphan' END AS kind
FROM p FULL OUTER JOIN l ON p.ID = l.ID
WHERE p.ID IS NULL OR l.ID IS NULL
