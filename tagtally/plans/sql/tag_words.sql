-- One row per piece of each cleaned tag line cut at single spaces.
SELECT game_id, batch_id, word
FROM (SELECT game_id, batch_id, rtrim(translate(replace(replace(array_to_string(list_transform(tags, lambda x: coalesce(x, 'null')), ' '), 'Document', ''), 'tags=', ''), ',[]{}', ''), ' ') AS line FROM games WHERE tags IS NOT NULL) AS l,
     unnest(string_split(line, ' ')) AS w(word)
WHERE line <> ''
