"""Generic DataFrame operators with no flight-specific logic.

Each is designed for skewed input in which one key may hold a third of all rows: it aggregates before the shuffle,
splits large groups into bounded blocks, or plans joins so that adaptive query execution can split skewed partitions.
"""
