"""Tables maintained by Structured Streaming.

In fund accounting, records can arrive arbitrarily late and duplicates can appear years after the original.
A watermark would therefore drop rows, while state would grow unbounded without one. The streams instead persist
their state in stored tables, and each micro-batch writes idempotently so it can be retried after a failure.
"""
