SELECT path, if(is_unsafe(path), NULL, type_first(path)) AS new_path,
       if(new_path IS NULL, 'rejected', 'moved') AS status, line_count
FROM log_files
