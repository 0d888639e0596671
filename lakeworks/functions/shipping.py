"""Python code that runs inside tasks.

Executors may not have this package installed.  Modules that define pandas UDFs or grouped
pandas functions register themselves here so that Spark's serializer ships their code by value
with each task, instead of asking the executor's Python to import it.  Installing the package on
the executors (or passing it with ``--py-files``) works as well; this makes it unnecessary.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_with_tasks(module_name: str) -> None:
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
