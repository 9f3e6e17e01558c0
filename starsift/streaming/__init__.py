"""Streaming jobs.

Rows can arrive days late and must not be dropped, so these streams set no watermark. They keep
small keyed state in RocksDB and write only changed rows. Results are independent of arrival
order, micro-batch boundaries and restarts.
"""
