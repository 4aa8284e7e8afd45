"""Batch jobs. Each takes a `Warehouse` and commits its changes to each table atomically."""
