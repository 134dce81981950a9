SELECT * FROM requests_after_pages
