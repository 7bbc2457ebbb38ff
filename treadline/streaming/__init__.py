"""Structured Streaming jobs for the gateway feed and incoming CSV files.

Each `start_*` function starts a job on a landing directory. The corresponding `stream_*` function replays a recorded
table through that job and returns the job's output table.
"""
