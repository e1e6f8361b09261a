"""Structured Streaming jobs.

Each job stores its tables and checkpoints in one directory. ``start`` returns a
:class:`~tremorwatch.streaming.runs.QueryGroup`; restarting on the same directory resumes the job.

There are two kinds of state. State keyed by device *and time* is naturally distributed across
tasks and uses Spark's state store. Ordered state keyed only by device would send a high-volume
device's entire micro-batch to one task, so those jobs avoid the skew by persisting a few rows per
device in a table and running the batch operators. Windows that must return late rows also persist
their state in a table.
"""
