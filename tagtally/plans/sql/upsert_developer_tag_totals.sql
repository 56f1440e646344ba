-- Repaired developer store with this catalog's (developer, tag) totals upserted.
WITH repaired AS (
  SELECT developer, tag, count
  FROM (SELECT publisher AS developer, tag, CAST(count AS BIGINT) AS count,
               row_number() OVER (PARTITION BY publisher, tag ORDER BY updated_at DESC, count DESC) AS rn
        FROM developer_tag_store)
  WHERE rn = 1),
totals AS (SELECT e AS developer, tag, count(*) AS count
  FROM (SELECT * FROM games
  WHERE NOT coalesce(list_contains(developer, ''), false)
    AND developer IS NOT NULL
    AND NOT (len(developer) > 0 AND tags IS NULL)
    AND NOT (len(developer) > 0 AND len(tags) > 0 AND len(list_filter(developer, lambda x: x IS NULL)) > 0)) AS g, unnest(g.developer) AS a(e), unnest(g.tags) AS b(tag)
  WHERE e <> ''
  GROUP BY e, tag)
SELECT developer, tag, count FROM totals
UNION ALL
SELECT developer, tag, count FROM repaired r
WHERE NOT EXISTS (SELECT 1 FROM totals t WHERE t.developer = r.developer AND t.tag IS NOT DISTINCT FROM r.tag)
