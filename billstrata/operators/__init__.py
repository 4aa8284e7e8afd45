"""Generic DataFrame operators that take columns as arguments and contain no billing logic.

All operators are designed for skewed data, where a single key may account for a third of the rows.
"""
