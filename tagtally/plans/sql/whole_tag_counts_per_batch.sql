-- Occurrences of each whole tag within each batch.
SELECT batch_id, tag, count(*) AS count FROM games, unnest(tags) AS t(tag) GROUP BY batch_id, tag
