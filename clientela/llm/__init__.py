"""Operators that turn a web crawl into training data for language models.

Documents are rows with an integer ``doc_id`` and a ``text``. ``README.md`` in this directory lists the operators, and
``jobs`` applies each of them to the tables in a data directory. Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle worker code by value so that it ships with each task and executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
