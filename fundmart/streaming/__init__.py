"""Structured Streaming jobs over arriving feed files.

Each job reads a folder of raw feed files as a stream with the declared raw
schema and handles every micro-batch in ``foreachBatch``. Results are kept
as versioned tables (see ``fundmart.storage``) together with the log of
handled micro-batch ids; a replayed micro-batch after a restart is skipped,
and Spark's checkpoint records source progress, so no row is lost or
counted twice.
"""
from fundmart.streaming.transactions import run_transaction_stream

__all__ = [ "run_transaction_stream"]
