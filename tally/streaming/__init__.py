"""Structured Streaming jobs over arriving result reports.

Sources are Parquet files of raw reports arriving in a folder (any path or glob);
state lives in Spark's checkpointed state store, and sinks are keyed change logs
written per micro-batch, so a replayed batch overwrites its own output and a restart
from the checkpoint neither loses nor double-applies a report.
"""
