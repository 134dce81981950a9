"""The five daily reports, their chart data and their historical backfills."""
