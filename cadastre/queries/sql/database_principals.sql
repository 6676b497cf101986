SELECT instance_id, database_id, database_name, principal_id, name, type_desc, default_schema_name, create_date,
       modify_date, if(major >= 11, authentication_type_desc, 'N/A') AS authentication_type_desc
FROM known_principals
LEFT JOIN version_census USING (instance_id)
WHERE is_reported
