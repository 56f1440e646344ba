-- Games set aside by the developer count, with the reason.
SELECT game_id, batch_id, arrived_at, reason
FROM (SELECT *, CASE
        WHEN developer IS NULL THEN 'missing_developer'
        WHEN len(developer) > 0 AND tags IS NULL THEN 'missing_tags'
        WHEN len(developer) > 0 AND len(tags) > 0 AND len(list_filter(developer, lambda x: x IS NULL)) > 0 THEN 'null_developer'
      END AS reason
      FROM games WHERE NOT coalesce(list_contains(developer, ''), false))
WHERE reason IS NOT NULL
