"""Ship task-side Python helpers to executors with the task itself.

Functions run by ``mapInArrow`` / ``mapInPandas`` are pickled on the driver.
Registering their modules for pickling by value sends the code along with each
task, so executors need no installed copy of this package.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_by_value(*module_names: str) -> None:
    for name in module_names:
        cloudpickle.register_pickle_by_value(sys.modules[name])
