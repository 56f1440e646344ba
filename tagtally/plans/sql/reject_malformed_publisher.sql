-- Games set aside by the publisher count, with the reason.
SELECT game_id, batch_id, arrived_at, reason
FROM (SELECT *, CASE
        WHEN publisher IS NULL THEN 'missing_publisher'
        WHEN len(publisher) > 0 AND tags IS NULL THEN 'missing_tags'
        WHEN len(publisher) > 0 AND len(tags) > 0 AND len(list_filter(publisher, lambda x: x IS NULL)) > 0 THEN 'null_publisher'
      END AS reason
      FROM games WHERE NOT coalesce(list_contains(developer, ''), false))
WHERE reason IS NOT NULL
