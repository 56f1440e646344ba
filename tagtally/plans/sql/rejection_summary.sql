-- Rows each pair count drops (blank developer) or rejects, by reason.
WITH marked AS (
  SELECT coalesce(list_contains(developer, ''), false) AS blank,
         CASE WHEN developer IS NULL THEN 'missing_developer'
              WHEN len(developer) > 0 AND tags IS NULL THEN 'missing_tags'
              WHEN len(developer) > 0 AND len(tags) > 0 AND len(list_filter(developer, lambda x: x IS NULL)) > 0 THEN 'null_developer'
         END AS developer_reason,
         CASE WHEN publisher IS NULL THEN 'missing_publisher'
              WHEN len(publisher) > 0 AND tags IS NULL THEN 'missing_tags'
              WHEN len(publisher) > 0 AND len(tags) > 0 AND len(list_filter(publisher, lambda x: x IS NULL)) > 0 THEN 'null_publisher'
         END AS publisher_reason
  FROM games),
reasons AS (
  SELECT 'developer' AS job, CASE WHEN blank THEN 'blank_developer' ELSE developer_reason END AS reason FROM marked
  UNION ALL
  SELECT 'publisher' AS job, CASE WHEN blank THEN 'blank_developer' ELSE publisher_reason END AS reason FROM marked)
SELECT job, reason, count(*) AS rows FROM reasons WHERE reason IS NOT NULL GROUP BY job, reason
