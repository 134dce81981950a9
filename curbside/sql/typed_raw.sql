SELECT position AS record_id, * EXCLUDE (feed, page_id, position) FROM typed_records WHERE feed = 'raw'
