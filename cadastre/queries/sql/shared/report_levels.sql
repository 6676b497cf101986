SELECT 0 AS level, unnest([
    'Version', 'Server Config', 'Linked Servers', 'SQL Agent Jobs', 'Server Logins', 'Database Summary']) AS report
UNION ALL
SELECT 1, unnest(['DB Principals', 'Role Members', 'Permissions', 'Object Summary'])
UNION ALL
SELECT 2, unnest([
    'Tables+Columns', 'Primary Keys', 'No-PK Tables', 'Foreign Keys', 'Indexes', 'Check Constraints', 'SP Code',
    'Function Code', 'Trigger Code', 'View Code', 'Table Sizes', 'Extended Properties', 'Dependencies', 'User Types'])
