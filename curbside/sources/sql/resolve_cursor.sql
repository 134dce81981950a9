SELECT *, strftime(cursor_at, '%Y-%m-%dT%H:%M:%S') AS source_text FROM run_cursors
