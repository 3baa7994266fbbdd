"""Make grouped pandas functions self-contained on executors.

Functions handed to applyInPandas are pickled on the driver.  Registering
their module "by value" embeds the module's code in the pickle, so Python
workers do not need this package installed or on their path.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_by_value(module_name: str) -> None:
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
