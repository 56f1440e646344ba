-- Documents and word occurrences per batch.
SELECT batch_id, count(*) AS documents,
       CAST(sum(CASE WHEN line IS NULL OR line = '' THEN 0 ELSE len(string_split(line, ' ')) END) AS BIGINT) AS words
FROM (SELECT batch_id, CASE WHEN tags IS NULL THEN NULL ELSE rtrim(translate(replace(replace(array_to_string(list_transform(tags, lambda x: coalesce(x, 'null')), ' '), 'Document', ''), 'tags=', ''), ',[]{}', ''), ' ') END AS line FROM games)
GROUP BY batch_id
