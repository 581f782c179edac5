"""Structured Streaming jobs that update stored tables as new rows arrive.

Each ``start_*`` function starts a streaming query on any stream with the table's schema, and can run indefinitely with
a ``trigger`` interval. The ``stream_*`` jobs process the data available in an input folder and stop. Progress is
checkpointed in the job's folder and writes are idempotent, so a stopped job resumes without data loss or duplicates.

Figures are revised months later and late data is always accepted, so there are no watermarks. Instead, state is kept
small by keying it per place-year or per block of lines, never per line.
"""
