SELECT instance_id, database_id, database_name, coalesce(schema_name, '') AS schema_name, type_desc,
       count(*) AS quantity, max(modify_date) AS last_modified
FROM typed_objects
JOIN collected_databases USING (instance_id, database_id)
WHERE NOT is_ms_shipped
GROUP BY ALL
