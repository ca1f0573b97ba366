"""Structured Streaming jobs that incrementally update stored tables.

Sales rows can arrive up to a year late and must still be included, so no job sets a watermark.
"""
