SELECT instance_id, run_id, coalesce(folder, '*') AS top_dir, count(*) AS files,
       sum(try_cast(megabytes AS DECIMAL(38, 16)))::DECIMAL(18, 2) AS size_mb,
       count(DISTINCT folded_database) FILTER (database_name IS NOT NULL) AS databases,
       count(DISTINCT (folded_database, folded_schema)) FILTER (schema_name IS NOT NULL) AS schemas
FROM (
    SELECT *,
           if(database_name IS NULL, '_instance', regexp_replace(folded_database, '[\\/:*?"<>|]', '_', 'g')) AS folder
    FROM extract_lines
    WHERE event = 'success')
GROUP BY instance_id, run_id, ROLLUP (folder)
