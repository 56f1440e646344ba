-- Occurrences of each word within each batch.
SELECT batch_id, word, count(*) AS count
FROM (SELECT batch_id, rtrim(translate(replace(replace(array_to_string(list_transform(tags, lambda x: coalesce(x, 'null')), ' '), 'Document', ''), 'tags=', ''), ',[]{}', ''), ' ') AS line FROM games WHERE tags IS NOT NULL) AS l,
     unnest(string_split(line, ' ')) AS w(word)
WHERE line <> ''
GROUP BY batch_id, word
