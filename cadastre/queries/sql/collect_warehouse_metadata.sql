-- Reads listed_databases in place of collected_databases.
-- Reads listed_schemas in place of collected_schemas.
SELECT * FROM collect_metadata
