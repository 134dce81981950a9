"""Analytics on the requests table beyond the daily reports: workload, trends, geospatial analysis and estimates."""
