-- The ten tags of each hour whose use rose most against the hour before.
WITH counts AS (
  SELECT date_trunc('hour', arrived_at) AS hour, tag, count(*) AS count
  FROM games, unnest(tags) AS t(tag) WHERE tag IS NOT NULL GROUP BY ALL),
rises AS (
  SELECT c.hour, c.tag, c.count, c.count - coalesce(b.count, 0) AS rise
  FROM counts c LEFT JOIN counts b ON b.tag = c.tag AND b.hour = c.hour - INTERVAL 1 HOUR)
SELECT hour, CAST(row_number() OVER (PARTITION BY hour ORDER BY rise DESC, tag) AS INTEGER) AS rank, tag, count, rise
FROM rises WHERE rise > 0
QUALIFY rank <= 10
