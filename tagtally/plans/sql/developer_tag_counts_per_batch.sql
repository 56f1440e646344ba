-- Pairs of (developer, whole tag) counted within each batch.
SELECT batch_id, e AS developer, tag, count(*) AS count
FROM (SELECT * FROM games
  WHERE NOT coalesce(list_contains(developer, ''), false)
    AND developer IS NOT NULL
    AND NOT (len(developer) > 0 AND tags IS NULL)
    AND NOT (len(developer) > 0 AND len(tags) > 0 AND len(list_filter(developer, lambda x: x IS NULL)) > 0)) AS g, unnest(g.developer) AS a(e), unnest(g.tags) AS b(tag)
WHERE e <> ''
GROUP BY batch_id, e, tag
