"""Ship Python helper modules to executors with the tasks that use them.

Python functions run on executors (pandas UDFs, stateful stream functions) are
pickled together with the tasks.  Registering their module for pickling by
value sends its code along, so executors need only PySpark, pandas and Arrow,
not this package installed.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_with_tasks(module_name: str) -> None:
    """Pickle functions of ``module_name`` by value instead of by import path."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
