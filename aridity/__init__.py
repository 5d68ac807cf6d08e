"""aridity: a Spark-native drought and weather mart.

Raw weekly drought-score feeds, county boundary archives and daily station
readings are cleaned into typed tables, matched county-to-station, and aligned
on Tuesday-anchored map weeks into an analysis-ready mart, with freshness,
quality and correlation reports on top.  Every step is a DataFrame function
that Catalyst plans; Python runs on executors only where a payload has to be
decoded (zip archives, dBase attribute tables, URL fetches).
"""

__version__ = "0.1.0"

import sys as _sys

try:
    # Functions that run in Python workers (pandas UDFs, mapInPandas) are
    # shipped by value, so executors need no installed copy of this package.
    from pyspark import cloudpickle as _cloudpickle

    _cloudpickle.register_pickle_by_value(_sys.modules[__name__])
except (ImportError, AttributeError):
    pass
