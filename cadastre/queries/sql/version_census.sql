SELECT instance_id, product_version, product_level, edition, coalesce(stated, 10) AS major,
       CASE WHEN stated BETWEEN 10 AND 16
            THEN ['2008/2008R2', '2012', '2014', '2016', '2017', '2019', '2022'][stated - 9]
            ELSE 'Unknown' END AS release,
       major >= 14 AS has_string_agg, major >= 13 AS has_temporal
FROM (
    SELECT *, try_cast(regexp_extract(
        concat_ws('|', product_version, product_level, edition, full_version), '(\d+)\.\d+\.\d+', 1) AS INT) AS stated
    FROM sql_instances)
