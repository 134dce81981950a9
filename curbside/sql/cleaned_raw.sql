-- Each run's batch: the last loadable record of every key.
SELECT * FROM typed_raw
WHERE unique_key IS NOT NULL AND created_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY run_id, unique_key ORDER BY record_id DESC) = 1
