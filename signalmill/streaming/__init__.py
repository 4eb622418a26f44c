"""Structured Streaming versions of the jobs.

Each function returns a ``DataStreamWriter``; the caller sets the trigger and starts the query. No stream
uses a watermark, because events must be counted however late they arrive. All sinks upsert absolute
values, so replaying a micro-batch after a failure is idempotent.
"""
