SELECT mark_name, mark,
       (SELECT count(*) FROM records WHERE mark IS NULL OR event_time > mark) AS new_rows,
       (SELECT min(event_time) FROM records WHERE mark IS NULL OR event_time > mark) AS first_new,
       (SELECT max(event_time) FROM records) AS incoming_max
FROM (VALUES
    ('iso', TIMESTAMP '2026-10-01'), ('seconds', epoch_ms(1790985600000)), ('millis', epoch_ms(1791158400000)),
    ('future', TIMESTAMP '2030-01-01'), ('junk', NULL), ('none', NULL)
) AS marks (mark_name, mark)
