-- (publisher, tag) pairs counted under the most frequent spelling of each name.
WITH pairs AS (
  SELECT publisher, tag, count FROM (
SELECT e AS publisher, tag, count(*) AS count
FROM (SELECT * FROM games
  WHERE NOT coalesce(list_contains(developer, ''), false)
    AND publisher IS NOT NULL
    AND NOT (len(publisher) > 0 AND tags IS NULL)
    AND NOT (len(publisher) > 0 AND len(tags) > 0 AND len(list_filter(publisher, lambda x: x IS NULL)) > 0)) AS g, unnest(g.publisher) AS a(e), unnest(g.tags) AS b(tag)
WHERE e <> ''
GROUP BY e, tag) AS totals
  WHERE trim(publisher, ' ') <> ''),
plain AS (
  SELECT *, translate(trim(regexp_replace(publisher, ' +', ' ', 'g'), ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS p,
         translate(trim(regexp_replace(tag, ' +', ' ', 'g'), ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS t FROM pairs),
names AS (SELECT p, publisher FROM plain GROUP BY p, publisher QUALIFY row_number() OVER (PARTITION BY p ORDER BY sum(count) DESC, publisher) = 1),
tags AS (SELECT t, tag FROM plain WHERE tag IS NOT NULL GROUP BY t, tag QUALIFY row_number() OVER (PARTITION BY t ORDER BY sum(count) DESC, tag) = 1)
SELECT n.publisher, g.tag, CAST(sum(count) AS BIGINT) AS count
FROM plain JOIN names n USING (p) LEFT JOIN tags g ON g.t = plain.t
GROUP BY n.publisher, g.tag
