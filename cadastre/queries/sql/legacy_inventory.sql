SELECT DISTINCT instance_id, concat(folder, '\', name) AS package_path, name AS package_name, folder, description,
       createdate, vermajor, verminor, octet_length(content) // 1024 AS size_kb,
       trim(regexp_replace(replace(package_path, '\', '_'), '^_', ''), E' \t\r\n\f' || chr(11)) || '.dtsx' AS file_name
FROM package_files
WHERE store = 'legacy'
