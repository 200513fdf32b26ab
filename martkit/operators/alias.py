"""Weighted random sampling of rows using a distributed alias table.

An alias table (Walker, 1977) has one equally likely slot per row. A light (below-average weight)
row fills only part of its slot, and a heavy row fills the remainder. Sampling picks a uniform slot
and flips a biased coin, so the join is not skewed even if one row holds nearly all the weight. The
table is built from prefix sums, as in Hübschle-Schneider and Sanders, "Parallel Weighted Random
Sampling" (2019).
"""

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, lit, struct, when

from martkit.functions import ColumnOrName, as_column
from martkit.functions.draws import SeededRandom
from martkit.operators.ordered import (
    OrderedGroups,
    count_before,
    max_before,
    min_after,
    sum_before,
)
from martkit.sources.scratch import materialize

# Weights are scaled to integers, the largest to this value, so that sums are exact in any order.
_MAX_TOTAL_WEIGHT = 2**48
_INTEGER_DECIMAL_TYPE = "decimal(38,0)"


@dataclass(frozen=True)
class AliasTable:
    """Numbered ``slots``, each yielding ``own`` with probability ``share``, otherwise ``alias``."""

    size: int
    slots: DataFrame

    @classmethod
    def of(cls, parents: DataFrame, key: str, weight: ColumnOrName) -> "AliasTable":
        """Build the table from parent rows with positive, finite weight. ``key`` must be unique."""
        weighted_df = materialize(
            parents.select(
                col(key).alias("key"),
                struct("*").alias("own"),
                as_column(weight).cast("double").alias("weight"),
            ).where((col("weight") > 0) & (col("weight") < float("inf")))
        )
        size, max_weight = weighted_df.agg(count("*"), F.max("weight")).first()
        scaled_weight = ceil(
            col("weight") / (max_weight or 1) * _MAX_TOTAL_WEIGHT
        ).cast(_INTEGER_DECIMAL_TYPE)
        # Each weight is multiplied by the slot count, so a slot's capacity is the total weight.
        slot_capacity = lit(
            weighted_df.agg(F.sum(scaled_weight)).first()[0] or Decimal(1)
        )
        surplus = scaled_weight * size - slot_capacity
        is_heavy, amount = col("heavy"), col("amount")

        # Compute separate prefix sums of the light rows' deficits and the heavy rows' surpluses.
        classified_df = weighted_df.withColumns(
            {"heavy": surplus > 0, "amount": F.abs(surplus)}
        ).drop("weight")
        prefix_sums = OrderedGroups.of(classified_df, ["heavy"], ["key"]).with_running(
            start=sum_before(amount)
        )
        end = col("start") + amount
        merge_keys = {"line": lit(0), "at": when(is_heavy, end).otherwise(col("start"))}

        # A light row's alias is the heavy row whose surplus interval contains the start of its
        # deficit. If that exceeds the heavy row's surplus, the next heavy row fills the shortfall.
        merged_df = (
            OrderedGroups.of(
                prefix_sums.rows.withColumns(merge_keys),
                ["line"],
                ["at", ~is_heavy, "key"],
            )
            .with_running(
                slot=count_before(),
                filled_until=max_before(when(~is_heavy, end)),
                next_heavy=min_after(when(is_heavy, struct("at", "own"))),
            )
            .rows
        )
        deficit = when(is_heavy, col("filled_until") - col("at")).otherwise(amount)
        share = 1 - deficit.cast("double") / slot_capacity.cast("double")
        alias = col("next_heavy.own").alias("alias")
        return cls(size, merged_df.select("slot", "own", share.alias("share"), alias))

    def draw_for(self, df: DataFrame, rng: SeededRandom) -> DataFrame:
        """Add to each row the columns of a parent sampled with replacement.

        Returns no rows if the alias table is empty.
        """
        slots = self.slots.select(
            col("slot").alias("_slot"), struct("*").alias("_choice")
        )
        choice = col("_choice")
        use_own_row = rng.fraction("coin") < choice["share"]
        return (
            df.withColumn("_slot", rng.integer("slot", 0, max(self.size - 1, 0)))
            .join(slots, "_slot")
            .withColumn(
                "_parent", when(use_own_row, choice["own"]).otherwise(choice["alias"])
            )
            .select(*df.columns, "_parent.*")
        )
