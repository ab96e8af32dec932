"""Business reports over the clean tables.

Every report is called as ``report(spark, source)`` and returns a DataFrame. ``source`` is a folder of staging
tables, which are then cleaned on the fly, or a :class:`marketloom.CleanTables`. Duplicate rows are counted unless
a report says otherwise; metrics are rounded once, at the end, half away from zero.
"""
