"""Ingestion and export: the remote source, API pages, the landing zone, the cursor and exports."""
