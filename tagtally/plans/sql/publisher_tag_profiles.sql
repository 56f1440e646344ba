-- Each publisher's (tag, count) entries sorted by tag, a null tag first.
WITH totals AS (
  SELECT e AS publisher, tag, count(*) AS count
  FROM (SELECT * FROM games
  WHERE NOT coalesce(list_contains(developer, ''), false)
    AND publisher IS NOT NULL
    AND NOT (len(publisher) > 0 AND tags IS NULL)
    AND NOT (len(publisher) > 0 AND len(tags) > 0 AND len(list_filter(publisher, lambda x: x IS NULL)) > 0)) AS g, unnest(g.publisher) AS a(e), unnest(g.tags) AS b(tag)
  WHERE e <> ''
  GROUP BY e, tag)
SELECT publisher, list(struct_pack(tag := tag, count := count) ORDER BY tag NULLS FIRST) AS profile
FROM totals GROUP BY publisher
