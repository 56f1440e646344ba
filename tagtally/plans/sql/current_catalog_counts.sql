-- Games that now have each (developer, tag) and (publisher, tag) pair, after all revisions.
WITH current AS (
  SELECT game_id, developer, publisher, tags FROM games
  WHERE arrived_at = (SELECT max(arrived_at) FROM games g WHERE g.game_id = games.game_id)
    AND NOT coalesce(list_contains(developer, ''), false)),
named AS (
  SELECT game_id, kind, names, tags
  FROM (SELECT game_id, 'developer' AS kind, developer AS names, tags FROM current
        UNION ALL SELECT game_id, 'publisher', publisher, tags FROM current)
  WHERE names IS NOT NULL AND tags IS NOT NULL AND (len(tags) = 0 OR len(list_filter(names, lambda x: x IS NULL)) = 0))
SELECT kind, name, tag, count(DISTINCT game_id) AS games
FROM named, unnest(names) AS n(name), unnest(tags) AS t(tag)
WHERE name <> ''
GROUP BY kind, name, tag
