"""Structured Streaming jobs.

These jobs do not use watermarks: late rows and late duplicates are always handled, so results are
independent of arrival order, batch size and restarts. State therefore grows with the number of
keys and is stored in RocksDB rather than on the heap.
"""
