"""eventide: event-log analytics on Spark.

Operators take DataFrames and return DataFrames. The same meaning holds on
tables and, where a stream form exists, on Structured Streaming. Planning,
shuffles and state are left to Spark; Python runs only where an operator is
sequential by nature (anchored periods, bounded queues, board change feeds).
"""

from eventide.session import build_session, checkpoint_root

__all__ = ["build_session", "checkpoint_root"]
