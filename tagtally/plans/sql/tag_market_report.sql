-- Games, share, publishers and median price of each tag and release year.
WITH current AS (
  SELECT *, CAST(CASE WHEN regexp_full_match(release_date, '([0-9]{1,2} (Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec),|(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)) [0-9]{4}') THEN right(release_date, 4)
                      WHEN regexp_full_match(release_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN left(release_date, 4) END AS INTEGER) AS release_year
  FROM games WHERE arrived_at = (SELECT max(arrived_at) FROM games g WHERE g.game_id = games.game_id)),
tagged AS (SELECT game_id, release_year, publisher, price, tag FROM current, unnest(tags) AS t(tag) WHERE tag <> ''),
counts AS (SELECT tag, release_year, count(DISTINCT game_id) AS games FROM tagged GROUP BY ALL),
years AS (SELECT release_year, count(DISTINCT game_id) AS all_games FROM current GROUP BY ALL),
names AS (SELECT tag, release_year, count(DISTINCT name) AS publishers FROM tagged, unnest(publisher) AS p(name) WHERE name <> '' GROUP BY ALL),
prices AS (SELECT tag, release_year, median(price) AS median_price FROM (SELECT DISTINCT tag, release_year, game_id, price FROM tagged) GROUP BY ALL)
SELECT c.tag, c.release_year, games, games / all_games AS share, coalesce(publishers, 0) AS publishers, median_price
FROM counts c JOIN years y ON y.release_year IS NOT DISTINCT FROM c.release_year
LEFT JOIN names n ON n.tag = c.tag AND n.release_year IS NOT DISTINCT FROM c.release_year
LEFT JOIN prices p ON p.tag = c.tag AND p.release_year IS NOT DISTINCT FROM c.release_year
