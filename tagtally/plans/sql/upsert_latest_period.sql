-- Period store with each word's latest-batch count upserted.
WITH per_batch AS (
  SELECT batch_id, word, count(*) AS count
  FROM (SELECT batch_id, rtrim(translate(replace(replace(array_to_string(list_transform(tags, lambda x: coalesce(x, 'null')), ' '), 'Document', ''), 'tags=', ''), ',[]{}', ''), ' ') AS line FROM games WHERE tags IS NOT NULL) AS l,
       unnest(string_split(line, ' ')) AS w(word)
  WHERE line <> ''
  GROUP BY batch_id, word),
latest AS (
  SELECT word, count FROM (SELECT *, row_number() OVER (PARTITION BY word ORDER BY batch_id DESC) AS rn FROM per_batch)
  WHERE rn = 1)
SELECT word, count FROM latest
UNION ALL
SELECT word, CAST(count AS BIGINT) AS count FROM word_period_store s
WHERE NOT EXISTS (SELECT 1 FROM latest t WHERE t.word = s.word)
