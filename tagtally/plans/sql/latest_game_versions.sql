-- The delivered row of each game with the greatest arrived_at (ties: any one).
SELECT game_id, title, developer, publisher, tags, release_date, price, batch_id, arrived_at, updated_at
FROM (SELECT *, row_number() OVER (PARTITION BY game_id ORDER BY arrived_at DESC) AS rn FROM games)
WHERE rn = 1
