-- Every catalog row as delivered.
SELECT game_id, title, developer, publisher, tags, release_date, price, batch_id, arrived_at, updated_at FROM games
