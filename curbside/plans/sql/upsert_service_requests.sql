SELECT * FROM upserted_requests
