"""Structured Streaming jobs that incrementally update a stored table as rows arrive.

Each job processes the data that has arrived since its last run with the same ``output``, and returns the table.
With ``every``, it keeps running and polls for new rows at that interval, in seconds. Late data is always
accepted, so there are no watermarks: a record for 2003 may well arrive in 2024.
"""
