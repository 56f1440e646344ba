-- The twenty most frequent words, ties by word in binary order.
WITH totals AS (
  SELECT word, count(*) AS count
  FROM (SELECT rtrim(translate(replace(replace(array_to_string(list_transform(tags, lambda x: coalesce(x, 'null')), ' '), 'Document', ''), 'tags=', ''), ',[]{}', ''), ' ') AS line FROM games WHERE tags IS NOT NULL) AS l,
       unnest(string_split(line, ' ')) AS w(word)
  WHERE line <> ''
  GROUP BY word)
SELECT CAST(row_number() OVER (ORDER BY count DESC, word) AS INTEGER) AS rank, word, count
FROM totals
ORDER BY count DESC, word
LIMIT 20
