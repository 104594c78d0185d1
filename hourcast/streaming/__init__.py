"""Structured Streaming jobs that update tables incrementally as feed files arrive.

Prices can be corrected months later and late data must never be dropped, so the jobs use no
watermarks. State that grows with the history is kept in partitioned tables instead of the state
store, and each micro-batch rewrites only the affected partitions.
"""
