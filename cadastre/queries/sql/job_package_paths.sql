SELECT DISTINCT instance_id, if(place > 0, 'file', 'prefix') AS kind,
       CASE WHEN place = 0 THEN regexp_extract(command, '(?s)^.*\\')
            WHEN starts_with(rest, '"\"') THEN if(contains(rest[4:], '\"'), split_part(rest[4:], '\"', 1), '')
            WHEN starts_with(rest, '"') THEN if(contains(rest[2:], '"'), split_part(rest[2:], '"', 1), '')
            ELSE regexp_extract(rest, '^[^ \t\r\n\v\f]*') END AS dtsx_path
FROM (
    SELECT *, strpos(lower(command), '/file ') AS place, ltrim(command[place + 6:], ' ') AS rest
    FROM steps_of_jobs
    WHERE runner IN ('ssis', 'cmdexec', 'powershell'))
WHERE (place > 0 OR contains(lower(command), '.dtsx')) AND dtsx_path <> ''
