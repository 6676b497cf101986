SELECT o.instance_id, o.database_id, database_name, schema_name, o.object_id, o.name AS object_name, e.minor_id,
       e.name AS property_name, e.value[1:4000] AS property_value, if(e.minor_id > 0, c.name, NULL) AS column_name
FROM (SELECT *, unnest(properties) AS e FROM scoped_objects) o
LEFT JOIN db_columns c
  ON c.instance_id = o.instance_id AND c.database_id = o.database_id
 AND c.object_id = o.object_id AND c.column_id = e.minor_id
WHERE e.class = 1
