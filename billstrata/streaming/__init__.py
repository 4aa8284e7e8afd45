"""Structured Streaming jobs for the table loads and two monitors.

Records can arrive months late and must not be dropped, so no job uses a watermark. Every job is idempotent: its
result depends neither on micro-batch boundaries nor on a batch being replayed after a restart.
"""
