"""Streaming jobs that incrementally update staging, the star schema and two reports."""
