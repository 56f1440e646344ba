-- Occurrences of each whole tag; a null element is a null tag.
SELECT tag, count(*) AS count FROM games, unnest(tags) AS t(tag) GROUP BY tag
