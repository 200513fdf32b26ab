"""Job registry, keyed by name. Batch jobs are the public functions taking ``(spark, source)``."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from martkit.mart import (
    audit,
    buyers,
    changes,
    facts,
    increments,
    ingestion,
    loads,
    repairs,
    staging,
)
from martkit.models import baskets, demand, recommendations, risk, segments
from martkit.pharmacy import completion, dataset, populate
from martkit.plans import (
    customers,
    estimates,
    integrity,
    inventory,
    purchasing,
    receivables,
    sales,
    service,
    summaries,
)
from martkit.streaming import alerts, dimensions, lines, returns, sessions, totals

_MODULES = (
    *(sales, summaries, customers, service, receivables, purchasing, inventory),
    *(integrity, estimates),
    *(loads, increments, facts, buyers, audit, staging),
    populate,
    *(baskets, demand, recommendations, risk, segments),
)


def _is_job(function: object, module: ModuleType) -> bool:
    if not inspect.isfunction(function) or function.__module__ != module.__name__:
        return False
    return inspect.getfullargspec(function).args == ["spark", "source"]


JOBS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in _MODULES
    for name, function in vars(module).items()
    if not name.startswith("_") and _is_job(function, module)
}

# Jobs that operate on a persisted database and require its location.
MAINTENANCE_JOBS: dict[str, Callable[..., DataFrame]] = {
    function.__name__: function
    for function in (
        ingestion.ingest_delivery,
        repairs.diagnose_quarantine,
        repairs.repair_quarantine,
        changes.capture_snapshot,
        buyers.count_buyers,
        completion.fill_table,
        completion.complete_pharmacy,
        dataset.reset_pharmacy,
    )
}

STREAMING_JOBS: dict[str, Callable[..., StreamingQuery]] = {
    function.__name__: function
    for function in (
        dimensions.keep_header_dimensions,
        dimensions.keep_customer_dimension,
        lines.flag_lines_in_amount_band,
        lines.match_headers_and_lines,
        totals.keep_weekday_sales,
        totals.keep_service_levels,
        sessions.keep_purchase_sessions,
        returns.keep_seller_returns,
        alerts.alert_unpaid_instalments,
    )
}
