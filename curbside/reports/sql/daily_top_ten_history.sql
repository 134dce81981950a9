SELECT today.report, today.request_date, today.rank, today.label, today.count, before.rank AS previous_rank
FROM daily_rankings today LEFT JOIN daily_rankings before
    ON before.report = today.report AND before.request_date = today.request_date - 1
    AND before.label IS NOT DISTINCT FROM today.label
