"""Structured Streaming jobs that incrementally update tables from incoming files of triple lines or change events."""
