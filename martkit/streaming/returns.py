"""Sliding-window counts of each seller's sales and returns over the last few weeks.

The state store holds one window per seller for each week that can still receive on-time headers,
with two counts per window. Headers are pre-aggregated within each partition, so a high-volume
seller does not cause task skew.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, date_sub, window
from pyspark.sql.streaming import StreamingQuery

from martkit.functions.dates import to_calendar_date
from martkit.sources.schemas import BIGINT, DATE, TEXT, schema_of
from martkit.sources.tables import Database
from martkit.streaming.state import FIRST_MONDAY, wall_time
from martkit.streaming.windowed import WindowedJob

# Document type that identifies a return.
RETURN_DOC_TYPE = "N"

SELLER_RETURNS_JOB = WindowedJob(
    "seller_returns",
    schema_of(
        personal=TEXT, desde=DATE, hasta=DATE, documentos=BIGINT, devoluciones=BIGINT
    ),
    closed="devoluciones_por_vendedor",
    late="devoluciones_cabeceras_tardias",
    overtaken="devoluciones_cabeceras_rebasadas",
)


def keep_seller_returns(
    headers: DataFrame,
    database: Database,
    *,
    weeks: int = 4,
    late_days: int = 30,
    every: str | None = None,
) -> StreamingQuery:
    """Count documents and returns per seller in ``weeks``-week windows starting every Monday.

    A header that arrives more than ``late_days`` after its sale is excluded from all windows and
    written to a side table of ``SELLER_RETURNS_JOB``, as is one whose file arrives after much newer
    files. Duplicates count once, and headers without a seller or sale time are ignored. If files
    arrive in ``fechacarga`` order, the result does not depend on how the input is split.
    """
    if weeks < 1:
        raise ValueError("a window is at least a week long")

    def aggregate_windows(sales_df: DataFrame) -> DataFrame:
        return_count = F.sum((col("tipodoc") == RETURN_DOC_TYPE).cast("bigint"))
        return (
            sales_df.groupBy(
                "personal", window("sold", f"{weeks} weeks", "1 week", FIRST_MONDAY)
            )
            .agg(count("*").alias("n"), return_count.alias("returns"))
            .select(*_window_columns("personal", "window", "n", "returns"))
        )

    return SELLER_RETURNS_JOB.start(
        headers, database, aggregate_windows, late_days, every
    )


def read_seller_returns(database: Database) -> DataFrame:
    """Return all non-empty windows, each from a Monday (``desde``) to a Sunday (``hasta``).

    ``documentos`` counts the seller's headers in the window, and ``devoluciones`` the returns among
    them. ``abierta`` marks windows that can still change. The stream may be running, stopped or
    interrupted.
    """
    state_columns = _window_columns(
        "key.personal", "key.window", "value.count", "value.sum"
    )
    return SELLER_RETURNS_JOB.read(database, "stateStoreSave", state_columns)


def _window_columns(
    seller_col: str, window_col: str, documents_col: str, returns_col: str
) -> list[Column]:
    start_date, end_exclusive = (
        to_calendar_date(wall_time(f"{window_col}.{bound}"))
        for bound in ("start", "end")
    )
    return [
        col(seller_col),
        start_date,
        date_sub(end_exclusive, 1),
        col(documents_col),
        col(returns_col),
    ]
