-- Each publisher's five most used tags; ties by tag, a null tag after the others.
SELECT publisher, CAST(rank AS INTEGER) AS rank, tag, count
FROM (SELECT *, row_number() OVER (PARTITION BY publisher ORDER BY count DESC, tag ASC NULLS LAST) AS rank
      FROM (SELECT e AS publisher, tag, count(*) AS count
  FROM (SELECT * FROM games
  WHERE NOT coalesce(list_contains(developer, ''), false)
    AND publisher IS NOT NULL
    AND NOT (len(publisher) > 0 AND tags IS NULL)
    AND NOT (len(publisher) > 0 AND len(tags) > 0 AND len(list_filter(publisher, lambda x: x IS NULL)) > 0)) AS g, unnest(g.publisher) AS a(e), unnest(g.tags) AS b(tag)
  WHERE e <> ''
  GROUP BY e, tag))
WHERE rank <= 5
