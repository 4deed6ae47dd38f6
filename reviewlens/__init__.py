"""reviewlens: rankings and checks over product comments, on Spark.

Stored comment documents and the live comment feed go through the same
column functions and operators: decode, infer the brand, count per batch,
rank, and publish. See the README for the list of jobs.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Ship this package's Python helpers (Arrow UDFs, mapInPandas functions) by
# value, so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
