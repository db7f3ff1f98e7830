-- over model_views
, mk AS (SELECT DISTINCT operation_cleaned AS key FROM M WHERE operation_cleaned IS NOT NULL),
  nodes AS (SELECT DISTINCT lower(regexp_replace(OperationName, '[^a-zA-Z]', '', 'g')) AS key FROM usage_extract
            WHERE OperationName IS NOT NULL AND lower(regexp_replace(OperationName, '[^a-zA-Z]', '', 'g')) <> ''
            UNION SELECT key FROM mk),
  links AS (SELECT a.key AS src, b.key AS dst FROM nodes a JOIN nodes b ON levenshtein(a.key, b.key) = 1),
  comp AS (SELECT * FROM (
    WITH RECURSIVE reach(key, other) AS (
      SELECT key, key FROM nodes
      UNION SELECT r.key, l.dst FROM reach r JOIN links l ON l.src = r.other)
    SELECT key, min(other) AS cluster FROM reach GROUP BY key))
SELECT c.key, c.cluster, count(*) OVER (PARTITION BY c.cluster) AS size, c.key IN (SELECT key FROM mk) AS mapped
FROM comp c
