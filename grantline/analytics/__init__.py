"""Analytical queries on the stored table. Each function takes the table as a DataFrame and returns a report.

All rows are counted, including duplicates. NaN markers are treated as nulls and strings are compared
exactly. Unless documented otherwise, a null grouping key forms its own group.
"""
