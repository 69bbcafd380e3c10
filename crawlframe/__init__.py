"""Web-crawl analytics on Spark: from a URL index and archive files to pages, topics and link graphs."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the Python helpers by value with each task, so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
