-- Publisher store with this catalog's (publisher, tag) totals upserted, null-safe on tag.
WITH totals AS (SELECT e AS publisher, tag, count(*) AS count
  FROM (SELECT * FROM games
  WHERE NOT coalesce(list_contains(developer, ''), false)
    AND publisher IS NOT NULL
    AND NOT (len(publisher) > 0 AND tags IS NULL)
    AND NOT (len(publisher) > 0 AND len(tags) > 0 AND len(list_filter(publisher, lambda x: x IS NULL)) > 0)) AS g, unnest(g.publisher) AS a(e), unnest(g.tags) AS b(tag)
  WHERE e <> ''
  GROUP BY e, tag)
SELECT publisher, tag, count FROM totals
UNION ALL
SELECT publisher, tag, CAST(count AS BIGINT) AS count FROM publisher_tag_store s
WHERE NOT EXISTS (SELECT 1 FROM totals t WHERE t.publisher = s.publisher AND t.tag IS NOT DISTINCT FROM s.tag)
