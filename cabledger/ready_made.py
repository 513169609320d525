"""Registry of queries by name. Each takes a session and an archive path and returns a DataFrame."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from cabledger.estimates import queries as estimates
from cabledger.models import queries as models
from cabledger.network import queries as network
from cabledger.plans import queries as plans
from cabledger.quality import queries as quality
from cabledger.reports import queries as reports
from cabledger.streaming import queries as streaming

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (plans, reports, quality, streaming, network, estimates, models)
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and "data_dir" in inspect.signature(function).parameters
}
