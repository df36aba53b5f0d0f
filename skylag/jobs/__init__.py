"""Batch jobs. Each reads the input tables, writes to a store directory, and is safe to rerun after an interruption."""
