SELECT s.instance_id, s.run_id, s.line_no, s.label, s.logged_at AS started_at,
       coalesce('slow_' || o.event, 'lost') AS state, date_diff('second', s.logged_at, o.logged_at) AS seconds
FROM (SELECT * FROM extract_lines WHERE event = 'start') s
ASOF LEFT JOIN (SELECT * FROM extract_lines WHERE event <> 'start') o
  ON o.instance_id = s.instance_id AND o.run_id = s.run_id AND o.label = s.label AND s.line_no < o.line_no
WHERE o.event IS NULL OR o.logged_at > s.logged_at + INTERVAL 600 SECOND
