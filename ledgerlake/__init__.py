"""ledgerlake: sales, store and translation data jobs expressed as Spark DataFrame plans.

Every operator is a plain function over DataFrames or Columns. Python runs on
executors only where a file format or a remote call needs it; everything else
stays in Spark SQL expressions so Catalyst can prune, push down and codegen it.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle

# Executors may not have this package installed. Pickling its functions by
# value ships the code along with every Python stage (mapInArrow, applyInPandas).
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
