"""Structured Streaming jobs over the task log and multipart receipts."""
