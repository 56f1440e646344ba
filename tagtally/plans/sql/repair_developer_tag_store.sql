-- One row per (developer, tag) of the developer store: the latest write, ties to the larger count.
SELECT developer, tag, count, updated_at
FROM (SELECT publisher AS developer, tag, CAST(count AS BIGINT) AS count, updated_at,
             row_number() OVER (PARTITION BY publisher, tag ORDER BY updated_at DESC, count DESC) AS rn
      FROM developer_tag_store)
WHERE rn = 1
