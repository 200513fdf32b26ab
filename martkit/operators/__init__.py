"""Generic DataFrame operators, independent of the sales and pharmacy domains.

None of them sends a whole table, or all rows for one key, through a single task.
"""
