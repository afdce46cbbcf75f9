"""Marketing campaign measurement on Spark, from audience lists to KPI reports."""

import sys

from pyspark import cloudpickle

from cellgauge.errors import CampaignError, CellgaugeError, SourceError
from cellgauge.operators.campaigns import Campaigns
from cellgauge.runtime import build_session
from cellgauge.sources.warehouse import Warehouse

__all__ = [
    "CampaignError",
    "Campaigns",
    "CellgaugeError",
    "SourceError",
    "Warehouse",
    "build_session",
]

# Serialize library code by value with each task, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
