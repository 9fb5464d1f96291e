"""Structured Streaming jobs over the booking event feed and the audit queue.

Every job takes a streaming DataFrame, so it runs on any source (a folder of
files, a message bus connector); results go to checkpointed sinks whose
micro-batch output is idempotent, so a restart from the checkpoint neither
loses nor repeats rows.
"""
