"""``DataFrame`` transformations that take column names and business constants as arguments.

All of them tolerate skewed keys. Groups are reduced with aggregates, which combine rows map-side before
the shuffle, and joins use ``joins.skew_join``, which lets Spark split hot keys.
"""
