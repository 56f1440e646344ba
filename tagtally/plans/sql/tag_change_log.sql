-- Tags that each version of a game added to or removed from the version before.
WITH versions AS (
  SELECT game_id, arrived_at, lag(arrived_at) OVER (PARTITION BY game_id ORDER BY arrived_at) AS before,
         lead(arrived_at) OVER (PARTITION BY game_id ORDER BY arrived_at) AS after
  FROM (SELECT DISTINCT game_id, arrived_at FROM games)),
tags AS (SELECT DISTINCT game_id, arrived_at, tag FROM games, unnest(tags) AS t(tag) WHERE tag IS NOT NULL)
SELECT game_id, arrived_at AS changed_at, tag, 'added' AS change FROM tags t JOIN versions v USING (game_id, arrived_at)
WHERE before IS NOT NULL AND NOT EXISTS (SELECT 1 FROM tags o WHERE o.game_id = t.game_id AND o.arrived_at = v.before AND o.tag = t.tag)
UNION ALL
SELECT game_id, after, tag, 'removed' FROM tags t JOIN versions v USING (game_id, arrived_at)
WHERE after IS NOT NULL AND NOT EXISTS (SELECT 1 FROM tags o WHERE o.game_id = t.game_id AND o.arrived_at = v.after AND o.tag = t.tag)
