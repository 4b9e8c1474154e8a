"""Structured Streaming jobs.

Sources may deliver duplicate or arbitrarily late rows, and every row must still be counted exactly once. No job
therefore sets a watermark: seen IDs are kept in the RocksDB state store, and every write is tagged with its
micro-batch, so replaying a batch after a restart is idempotent.
"""
