"""A twelve-month demand forecast for each medicine.

A medicine's demand is modelled as its share of the pharmacy's overall volume, with a separate
share for each calendar month. Most medicines are ordered too rarely to estimate twelve shares
reliably, so monthly shares are shrunk towards the quarterly share and quarterly shares towards the
annual one, according to the noise in the medicine's orders (empirical Bayes). A medicine with a
statistically significant year-over-year pattern keeps its own seasonality.
"""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from datetime import date
from statistics import median

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    bool_or,
    col,
    greatest,
    lit,
    map_from_arrays,
    posexplode,
    trunc,
    try_divide,
    when,
    zeroifnull,
)

from martkit.functions.money import sum_or_zero
from martkit.pharmacy.schemas import FORECASTS, SCHEMAS
from martkit.sources.inputs import Source, read_tables
from martkit.sources.scratch import materialize, scratch_scope
from martkit.sources.tables import Database

# Noise alone rarely pushes the ratio of between-month to within-month variance above this value.
_NOISE_RATIO = 3

# Weight of a pseudo-observation that contradicts the seasonal pattern, to discount short histories.
_SHRINKAGE_FACTOR = 0.25

_MONTHS = tuple(range(1, 13))
_QUARTERS = [_MONTHS[start : start + 3] for start in range(0, 12, 3)]

# The (period, parent period) pairs at each level of the seasonal hierarchy.
_SEASONAL_LEVELS = {
    "quarters": [(quarter, _MONTHS) for quarter in _QUARTERS],
    "months": [((month,), quarter) for quarter in _QUARTERS for month in quarter],
}


def forecast_medicine_demand(
    spark: SparkSession,
    source: Source,
    *,
    location: str | None = None,
    year: int = 2024,
) -> DataFrame:
    """Forecast each medicine's monthly demand for a year, and store it as pronosticos_demanda.

    Demand is the sum of positive ordered quantities, by the order's month. Only earlier months
    are learned from; the year's actual ``demanda`` stands beside the forecast for comparison.
    """
    orders, lines = read_tables(
        spark, source, "ordenes_compra", "detalle_ordenes_compra"
    )
    table = Database.open(spark, location, "farmacia").table(
        FORECASTS, SCHEMAS[FORECASTS]
    )
    quantity = col("cantidad_solicitada")
    with scratch_scope():
        monthly_demand = materialize(
            lines.where(col("medicamento_id").isNotNull() & (quantity > 0))
            .join(orders.where(col("fecha_emision") < date(year + 1, 1, 1)), "orden_id")
            .groupBy("medicamento_id", trunc("fecha_emision", "month").alias("mes"))
            .agg(
                F.sum(quantity).alias("demanda"),
                F.sum(F.pow(quantity, 2)).alias("squares"),
            )
        )
        table.replace(_forecast_year(monthly_demand, year))
    return table.read()


def _forecast_year(monthly_demand: DataFrame, year: int) -> DataFrame:
    is_historical = col("mes") < date(year, 1, 1)
    baseline = _DemandBaseline(
        dict(
            monthly_demand.where(is_historical)
            .groupBy("mes")
            .agg(F.sum("demanda"))
            .collect()
        )
    )
    weight = col("weight")
    share = col("demanda") / col("total")
    weighted_demand = weight * col("demanda")
    actual_demand = when(~is_historical, col("demanda"))

    def sum_for_month(month: int, demand: Column) -> Column:
        return sum_or_zero(when(F.month("mes") == month, demand))

    medicines = materialize(
        monthly_demand.withColumns(baseline.weight_and_total(col("mes")))
        .groupBy("medicamento_id")
        .agg(
            *(
                sum_for_month(month, weighted_demand).alias(f"past_{month}")
                for month in _MONTHS
            ),
            array(*(sum_for_month(month, actual_demand) for month in _MONTHS)).alias(
                "actual"
            ),
            F.sum(weight * weight * col("squares")).alias("squares"),
            F.sum(weighted_demand * share).alias("squared_shares"),
            bool_or(is_historical).alias("has_history"),
        )
        .where("has_history")
        .withColumns(baseline.shares())
        # Effective sample size: the number of equal-sized orders whose sum would be equally noisy.
        .withColumn(
            "orders", zeroifnull(F.pow(_past_demand(_MONTHS), 2) / col("squares"))
        )
    )
    shares = dict.fromkeys(_MONTHS, _share_column(_MONTHS))
    for level in _SEASONAL_LEVELS.values():
        observed_periods = [
            (period, parent) for period, parent in level if baseline.of(period)
        ]
        credibility = _credibility_weight(medicines, baseline, observed_periods)
        for period, parent in observed_periods:
            for month in period:
                shares[month] = shares[month] + credibility * (
                    _share_column(period) - _share_column(parent)
                )
    for month in _MONTHS:
        shares[month] += col("recurrence") * zeroifnull(
            _share_column((month,)) - shares[month]
        )
    forecasts = [
        greatest(shares[month], lit(0.0)) * baseline.expected(month)
        for month in _MONTHS
    ]
    medicines = medicines.withColumn("recurrence", _seasonality_strength(baseline))
    return medicines.select(
        "medicamento_id",
        array(*forecasts).alias("forecasts"),
        posexplode("actual").alias("index", "demanda"),
    ).select(
        "medicamento_id",
        add_months(lit(date(year, 1, 1)), "index").alias("mes"),
        "demanda",
        col("forecasts")[col("index")].alias("pronostico"),
    )


class _DemandBaseline:
    """The pharmacy's total historical demand by month, and its projection for next year.

    Medians prevent a one-off bulk order from being mistaken for trend or seasonality: a month's
    seasonal index is high only if its demand was high in most years. Every month is used, but an
    outlier with n times the typical demand for that month is weighted by 1 / n^2. Recurring peaks
    keep their full weight.
    """

    def __init__(self, totals: Mapping[date, int]):
        self._totals = totals
        self.n_months = len(totals)
        totals_by_year = defaultdict(list)
        for month, total in totals.items():
            totals_by_year[month.year].append(total)
        self._usual = {
            year: median(monthly_totals)
            for year, monthly_totals in totals_by_year.items()
        }
        relative_demand = {
            month: total / self._usual[month.year] for month, total in totals.items()
        }
        self._season = {
            month_number: median(
                [
                    1,
                    *(
                        relative_demand[month]
                        for month in totals
                        if month.month == month_number
                    ),
                ]
            )
            for month_number in _MONTHS
        }
        self._weights = {
            month: min(self._season[month.month] / relative_demand[month], 1.0) ** 2
            for month in sorted(totals)
        }

    def weight_and_total(self, month: Column) -> dict[str, Column]:
        """Return a historical month's weight and total demand; both are null for other months."""
        months = lit([past_month.isoformat() for past_month in self._weights]).cast(
            "array<date>"
        )

        def look_up(values: Mapping[date, float]) -> Column:
            value_array = lit(
                [float(values[past_month]) for past_month in self._weights]
            ).cast("array<double>")
            return map_from_arrays(months, value_array)[month]

        return {"weight": look_up(self._weights), "total": look_up(self._totals)}

    def of(self, months: Sequence[int]) -> float:
        """Return the weighted demand for the given calendar months across all past years."""
        weights = self._weights.items()
        return sum(
            weight * self._totals[past_month]
            for past_month, weight in weights
            if past_month.month in months
        )

    def expected(self, month: int) -> float:
        """Return the expected total demand for the given month of next year.

        Growth is extrapolated linearly and decline geometrically, so that neither a small first
        year nor a sharp drop produces an unrealistic level.
        """
        last_year = max(self._usual, default=0)
        level = self._usual.get(last_year, 1)
        previous_level = self._usual.get(last_year - 1, level)
        return (
            level
            * (1 + (level - previous_level) / max(level, previous_level))
            * self._season[month]
        )

    def shares(self) -> dict[str, Column]:
        """Return columns for a medicine's annual, quarterly and monthly shares of total demand."""
        periods = [
            _MONTHS,
            *(period for level in _SEASONAL_LEVELS.values() for period, _ in level),
        ]
        return {
            _share_column_name(period): try_divide(
                _past_demand(period), lit(self.of(period))
            )
            for period in periods
        }


def _credibility_weight(
    medicines: DataFrame,
    baseline: _DemandBaseline,
    level: Sequence[tuple[tuple, tuple]],
) -> Column:
    """Return the weight, from 0 to 1, given to a medicine's seasonal deviations at one level.

    Under pure noise, the expected chi-square of the deviations equals its degrees of freedom. The
    excess, pooled over all medicines, estimates the seasonal signal per order.
    """
    dof = len(level) - len({parent for _, parent in level})
    if dof == 0:
        return lit(0.0)
    sum_of_squares = sum(
        F.pow(_share_column(period) - _share_column(parent), 2) * baseline.of(period)
        for period, parent in level
    )
    chi_square = sum_of_squares * baseline.of(_MONTHS) / col("squares")
    (signal_per_order,) = medicines.agg(
        F.sum(chi_square - dof) / F.sum("orders")
    ).first()
    # Round so that the forecasts do not depend on floating-point summation order.
    signal = col("orders") * max(round(signal_per_order, 6), 0.0)
    return signal / (signal + dof)


def _seasonality_strength(baseline: _DemandBaseline) -> Column:
    """Score from 0 to 1 how consistently a medicine's monthly shares repeat year over year.

    This is an analysis of variance (ANOVA): it compares the variance between calendar months with
    the variance within each calendar month across years.
    """
    observed_months = [(month,) for month in _MONTHS if baseline.of((month,))]
    within_dof = baseline.n_months - len(observed_months)
    explained_sum_of_squares = sum(
        (
            F.pow(_share_column(month), 2) * baseline.of(month)
            for month in observed_months
        ),
        lit(0.0),
    )
    between_variance = (
        explained_sum_of_squares
        - F.pow(_share_column(_MONTHS), 2) * baseline.of(_MONTHS)
    ) / max(len(observed_months) - 1, 1)
    within_variance = (
        col("squared_shares")
        - explained_sum_of_squares
        + _SHRINKAGE_FACTOR * between_variance
    ) / (within_dof + _SHRINKAGE_FACTOR)
    return greatest(
        1 - _NOISE_RATIO * F.abs(try_divide(within_variance, between_variance)),
        lit(0.0),
    )


def _past_demand(months: Sequence[int]) -> Column:
    return sum(col(f"past_{month}") for month in months)


def _share_column_name(months: Sequence[int]) -> str:
    return f"share_{months[0]}_{months[-1]}"


def _share_column(months: Sequence[int]) -> Column:
    return col(_share_column_name(months))
