SELECT path, line_no, as_text(item, 'luid') AS item_luid,
       as_text(members(field(item, 'project')), 'name') AS project_name, as_text(change, 'action') AS action,
       as_integer(item, 'size') AS item_size, as_double(change, 'ratio') AS ratio,
       as_boolean(change, 'published') AS published, as_time(change, 'previousAt') AS previous_at,
       as_text(item, 'tags') AS tags
FROM (
    SELECT path, line_no, members(field(record, 'item')) AS item, members(field(record, 'change')) AS change
    FROM records WHERE event_type = 'content_change'
)
