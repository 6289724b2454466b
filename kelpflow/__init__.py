"""kelpflow: event-data jobs on Spark DataFrames and Structured Streaming.

Text is tokenised and counted per word, events are matched against strict
sequence patterns, and JSON messages from broker logs are decoded, cleaned,
routed and written to tables, search indexes and key-value hashes. Every job
is a plain function from DataFrame to DataFrame, so the same code runs on
stored tables and on streams.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming", "sinks"]

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Functions that run inside Python workers (pandas summaries, stateful stream
# functions, partition writers) are shipped with the task by value, so
# executors need no installed copy of this package.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
