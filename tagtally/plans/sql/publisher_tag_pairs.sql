-- (publisher, tag) pairs of accepted games, duplicates included, blank publisher names dropped.
SELECT game_id, batch_id, e AS publisher, tag
FROM (SELECT * FROM games
  WHERE NOT coalesce(list_contains(developer, ''), false)
    AND publisher IS NOT NULL
    AND NOT (len(publisher) > 0 AND tags IS NULL)
    AND NOT (len(publisher) > 0 AND len(tags) > 0 AND len(list_filter(publisher, lambda x: x IS NULL)) > 0)) AS g, unnest(g.publisher) AS a(e), unnest(g.tags) AS b(tag)
WHERE e <> ''
