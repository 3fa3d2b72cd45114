"""Customer-data loads, checks, features, marts and reports on PySpark.

The package is layered, and each layer uses only those before it:

* ``functions``: column expressions.
* ``sources``: the raw tables, file feeds, stored tables and the shared working folder.
* ``operators`` and ``models``: ``DataFrame`` transformations that work on any columns.
* ``streaming``: the loads that follow files as they arrive.
* ``plans``: the group's jobs, each a function of a session and a data folder.
"""

__version__ = "0.1.0"
