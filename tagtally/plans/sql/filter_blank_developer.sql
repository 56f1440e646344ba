-- Catalog rows whose developer array has no element exactly ''.
SELECT game_id, title, developer, publisher, tags, release_date, price, batch_id, arrived_at, updated_at
FROM games WHERE NOT coalesce(list_contains(developer, ''), false)
