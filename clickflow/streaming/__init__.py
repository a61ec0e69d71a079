"""Incremental processing with Structured Streaming.

Landing folders are read as a stream of files: each run picks up only files
it has not seen (also late files in old folders), and progress is kept in a
checkpoint so a stopped run resumes without loss or repeat.
"""
