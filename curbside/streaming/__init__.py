"""Structured Streaming jobs for table loads and live metrics.

Each job processes the available data and then stops; when restarted with the same folder, it resumes from its
checkpoint. None uses a watermark, because corrections arrive weeks late and must still be processed.
"""
