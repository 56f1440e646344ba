-- For each game the three tags it lacks that are closest to a tag it has.
WITH tags AS (
  SELECT DISTINCT game_id, tag FROM games, unnest(tags) AS t(tag)
  WHERE tag <> '' AND arrived_at = (SELECT max(arrived_at) FROM games g WHERE g.game_id = games.game_id)),
common AS (SELECT tag, count(*) AS n FROM tags GROUP BY tag HAVING count(*) >= 10),
own AS (SELECT game_id, tag, n FROM tags JOIN common USING (tag)),
close AS (
  SELECT a.tag AS because, b.tag AS tag, count(*) / (any_value(a.n) + any_value(b.n) - count(*)) AS score
  FROM own a JOIN own b ON a.game_id = b.game_id AND a.tag <> b.tag GROUP BY a.tag, b.tag),
best AS (
  SELECT o.game_id, c.tag, c.score, c.because FROM own o JOIN close c ON c.because = o.tag
  WHERE NOT EXISTS (SELECT 1 FROM own h WHERE h.game_id = o.game_id AND h.tag = c.tag)
  QUALIFY row_number() OVER (PARTITION BY o.game_id, c.tag ORDER BY c.score DESC, c.because) = 1)
SELECT game_id, CAST(row_number() OVER (PARTITION BY game_id ORDER BY score DESC, tag) AS INTEGER) AS rank, tag, score, because
FROM best QUALIFY rank <= 3
