-- Each game's cleaned tag line: tags joined by single spaces (null as 'null'),
-- 'Document' and 'tags=' deleted, the characters ,[]{} deleted, trailing spaces trimmed.
SELECT game_id, batch_id, line
FROM (SELECT game_id, batch_id, rtrim(translate(replace(replace(array_to_string(list_transform(tags, lambda x: coalesce(x, 'null')), ' '), 'Document', ''), 'tags=', ''), ',[]{}', ''), ' ') AS line FROM games WHERE tags IS NOT NULL)
WHERE line <> ''
