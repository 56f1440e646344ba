-- The first 50 (publisher, tag) counts of each batch in key order, a null tag first.
WITH per_batch AS (
  SELECT batch_id, e AS publisher, tag, count(*) AS count
  FROM (SELECT * FROM games
  WHERE NOT coalesce(list_contains(developer, ''), false)
    AND publisher IS NOT NULL
    AND NOT (len(publisher) > 0 AND tags IS NULL)
    AND NOT (len(publisher) > 0 AND len(tags) > 0 AND len(list_filter(publisher, lambda x: x IS NULL)) > 0)) AS g, unnest(g.publisher) AS a(e), unnest(g.tags) AS b(tag)
  WHERE e <> ''
  GROUP BY batch_id, e, tag)
SELECT batch_id, publisher, tag, count
FROM (SELECT *, row_number() OVER (PARTITION BY batch_id ORDER BY publisher, tag NULLS FIRST) AS rn FROM per_batch)
WHERE rn <= 50
