"""The stored data mart and the strategies for merging candidate rows into its dimensions."""

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, to_json, when

from martkit.functions.money import sum_or_zero
from martkit.mart.dimensions import DIMENSIONS, Dimension
from martkit.operators.constraints import Rule, violates_any, violated_rule_labels
from martkit.operators.merge import (
    MergeCounts,
    append_with_surrogate_keys,
    insert_new,
    upsert,
)
from martkit.session import run_concurrently, side_by_side
from martkit.sources.inputs import Source
from martkit.sources.schemas import BIGINT, TEXT, schema_of
from martkit.sources.scratch import materialize, scratch_scope
from martkit.sources.tables import Database, Table

log = logging.getLogger(__name__)

# The source row, the rules it violated, its validated values as JSON, and the count of such rows.
REJECTS_SCHEMA = schema_of(origen=TEXT, reglas=TEXT, valores=TEXT, filas=BIGINT)


@dataclass(frozen=True)
class LoadReport:
    """Load metrics. ``rejected`` and ``total`` are counted from the tables after the load."""

    dimension: str
    inserted: int
    updated: int
    rejected: int
    total: int


class LoadRejectedError(ValueError):
    """Raised when a strict load finds invalid new members. Nothing is written."""

    def __init__(
        self, dimension: str, new: int, invalid: int, violations: Mapping[str, int]
    ):
        super().__init__(
            f"{dimension}: {invalid} of {new} new rows break {dict(violations)}"
        )
        self.new = new
        self.invalid = invalid
        self.violations = violations


class Mart:
    """The mart database at ``location``, or a new mart in the shared folder if none is given.

    Tables are created on first use. A load keeps no state outside the tables and commits a
    dimension's new members atomically, so it is safe to rerun after any interruption.
    """

    def __init__(self, spark: SparkSession, location: str | None = None):
        self.spark = spark
        self.database = Database.open(spark, location, "mart")

    def create(self) -> "Mart":
        """Create any of the six dimension tables that do not exist yet."""
        for dimension in DIMENSIONS:
            self.table(dimension)
        return self

    def table(self, dimension: Dimension) -> Table:
        """Return the table that stores a dimension's members."""
        return self.database.table(dimension.name, dimension.schema)

    def rejects(self, dimension: Dimension) -> Table:
        """Return the table that stores a dimension's rejected candidates."""
        return self.database.table(f"{dimension.name}_rechazos", REJECTS_SCHEMA)

    def load(
        self, dimension: Dimension, candidates: DataFrame, *, tag: str | None = None
    ) -> LoadReport:
        """Insert new members, leave existing ones unchanged, and quarantine invalid candidates.

        Without a ``tag`` this is a full load, and its rejects overwrite earlier ones. With a
        ``tag`` it is an incremental load, and its rejects are appended once per tag.
        """
        table = self.table(dimension)
        key = dimension.key
        natural_key = dimension.natural_key
        existing_keys = table.read().select(col(natural_key).alias("_stored"))
        already_loaded = (col(natural_key) == col("_stored")) & _is_valid()
        pending_df = _validate_candidates(dimension, candidates).join(
            existing_keys, already_loaded, "left_anti"
        )

        def append(members: DataFrame) -> MergeCounts:
            return MergeCounts(
                append_with_surrogate_keys(table, members, key, [natural_key]),
                updated=0,
            )

        return self._merge(append, dimension, pending_df, tag)

    def load_strictly(self, dimension: Dimension, candidates: DataFrame) -> LoadReport:
        """Insert all new members, or raise ``LoadRejectedError`` if any new candidate is invalid.

        No rows are quarantined, and rejects from earlier loads are left unchanged.
        """
        table = self.table(dimension)
        existing_keys = table.read().select(dimension.natural_key)
        condensed_df = dimension.condensed(candidates)
        conditions = [
            lit(True),
            violates_any(dimension.rules),
            *map(Rule.broken, dimension.rules),
        ]
        with scratch_scope():
            new_df = materialize(
                condensed_df.join(existing_keys, dimension.natural_key, "left_anti")
            )
            new_count, invalid_count, *rule_counts = new_df.agg(
                *(
                    sum_or_zero(when(condition, col("filas")))
                    for condition in conditions
                )
            ).first()
            if invalid_count:
                violations = {
                    rule.label: n for rule, n in zip(dimension.rules, rule_counts) if n
                }
                raise LoadRejectedError(
                    dimension.name, new_count, invalid_count, violations
                )
            members = dimension.members(new_df)
            merge_counts = insert_new(
                table, members, dimension.key, dimension.natural_key
            )
        return _build_load_report(
            dimension, merge_counts, rejected=0, total=table.read().count()
        )

    def upsert(self, dimension: Dimension, candidates: DataFrame) -> LoadReport:
        """Like ``load``, but also update changed members, preserving their surrogate keys."""
        table = self.table(dimension)
        key = dimension.key
        natural_key = dimension.natural_key
        upsert_fn = partial(upsert, table, key=key, natural_key=natural_key)
        return self._merge(
            upsert_fn, dimension, _validate_candidates(dimension, candidates), None
        )

    def load_all(
        self,
        source: Source,
        dimensions: Sequence[Dimension] = DIMENSIONS,
        *,
        tag: str | None = None,
    ) -> list[LoadReport]:
        """Run ``load`` concurrently for several dimensions from one source."""

        def load_dimension(dimension: Dimension) -> LoadReport:
            return self.load(
                dimension, dimension.candidates(self.spark, source), tag=tag
            )

        return run_concurrently(self.spark, load_dimension, dimensions)

    def _merge(
        self,
        merge_fn: Callable[[DataFrame], MergeCounts],
        dimension: Dimension,
        validated_df: DataFrame,
        tag: str | None,
    ) -> LoadReport:
        def merge_and_count(valid_df: DataFrame) -> tuple[MergeCounts, int]:
            merge_counts = (
                MergeCounts(0, 0)
                if valid_df.isEmpty()
                else merge_fn(dimension.members(valid_df))
            )
            return merge_counts, self.table(dimension).read().count()

        with scratch_scope():
            # Materialize so that members and rejects share a single source scan and lookup.
            staged_df = materialize(validated_df)
            (merge_counts, total), rejected = side_by_side(
                self.spark,
                lambda: merge_and_count(staged_df.where(_is_valid()).drop("reglas")),
                lambda: self._set_aside(dimension, staged_df.where(~_is_valid()), tag),
            )
        return _build_load_report(dimension, merge_counts, rejected, total)

    def _set_aside(
        self, dimension: Dimension, invalid_df: DataFrame, tag: str | None
    ) -> int:
        validated_values = struct(
            *dict.fromkeys(rule.column for rule in dimension.rules)
        )
        rejects_df = (
            invalid_df.groupBy("origen", "reglas", validated_values.alias("valores"))
            .agg(F.sum("filas").alias("filas"))
            .withColumn("valores", to_json("valores", {"ignoreNullFields": "false"}))
        )
        table = self.rejects(dimension)
        if tag is None:
            table.replace(rejects_df)
        else:
            table.append(rejects_df, tag=tag)
        return table.read().agg(sum_or_zero("filas")).first()[0]


def _validate_candidates(dimension: Dimension, candidates: DataFrame) -> DataFrame:
    """Condense the candidates and add a ``reglas`` column listing the rules each one violates."""
    return dimension.condensed(candidates).withColumn(
        "reglas", violated_rule_labels(dimension.rules)
    )


def _is_valid() -> Column:
    return col("reglas") == ""


def _build_load_report(
    dimension: Dimension, merge_counts: MergeCounts, rejected: int, total: int
) -> LoadReport:
    report = LoadReport(dimension.name, *merge_counts, rejected, total)
    log.info("%s", report)
    return report
