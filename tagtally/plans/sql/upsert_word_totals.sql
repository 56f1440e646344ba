-- Word totals store with this catalog's word totals upserted.
WITH totals AS (SELECT word, count(*) AS count
  FROM (SELECT rtrim(translate(replace(replace(array_to_string(list_transform(tags, lambda x: coalesce(x, 'null')), ' '), 'Document', ''), 'tags=', ''), ',[]{}', ''), ' ') AS line FROM games WHERE tags IS NOT NULL) AS l,
       unnest(string_split(line, ' ')) AS w(word)
  WHERE line <> ''
  GROUP BY word)
SELECT word, count FROM totals
UNION ALL
SELECT word, CAST(count AS BIGINT) AS count FROM word_totals_store s
WHERE NOT EXISTS (SELECT 1 FROM totals t WHERE t.word = s.word)
