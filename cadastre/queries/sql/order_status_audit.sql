SELECT buffer_id, load_date AS log_date, if(json_type(j, '$.user') = 'VARCHAR', j ->> 'user', NULL) AS user_name,
       'Order Status Changed' AS action,
       'OrderID=' || if(json_type(j, '$.orderId') LIKE '%BIGINT', try_cast(j ->> 'orderId' AS BIGINT), NULL)
           || ' NewStatus=' || if(json_type(j, '$.status') = 'VARCHAR', j ->> 'status', NULL) AS details
FROM staged_records
WHERE feed = 'order_update'
  AND list_contains([lower(rtrim(c, ' ')) FOR c IN json_extract_string(j, '$.updatedColumns[*]')], 'status')
