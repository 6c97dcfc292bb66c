"""Make executor-side Python functions self-contained.

Functions passed to ``mapInArrow`` or ``applyInPandas`` are pickled and run
in Python workers.  Registering their module for by-value pickling means the
workers do not need this package installed; on a cluster that ships the
package with ``--py-files`` this is harmless.
"""

import sys

from pyspark import cloudpickle


def ship_by_value(module_name: str) -> None:
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
