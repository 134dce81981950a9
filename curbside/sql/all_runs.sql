SELECT run_id FROM load_runs UNION SELECT run_id FROM raw_requests
