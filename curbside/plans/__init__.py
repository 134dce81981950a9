"""Scheduled end-to-end pipelines, from source ingestion to published reports."""
