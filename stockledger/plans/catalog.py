"""Discovery of built-in jobs by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from stockledger.plans.access import jobs as access
from stockledger.plans.analytics import jobs as analytics
from stockledger.plans.loading import jobs as loading
from stockledger.plans.models import jobs as models
from stockledger.plans.quality import jobs as quality
from stockledger.plans.reports import jobs as reports
from stockledger.plans.stock import jobs as stock


def ready_made_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the job modules' public functions that take ``spark, source_dir`` first, by name."""
    return {
        name: function
        for module in (loading, quality, stock, reports, access, analytics, models)
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "source_dir"]
    }
