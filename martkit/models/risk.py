"""Logistic regression models for customer dissatisfaction and late payment risk.

Both models train on data before a cutoff year and score later data, so the labels returned with
their predictions can be used for out-of-time validation.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    exp,
    explode,
    greatest,
    isnull,
    least,
    lit,
    when,
    zeroifnull,
)

from martkit.functions.dates import to_calendar_date, start_of_day
from martkit.functions.grades import (
    valid_satisfaction_score,
    delivery_delay,
    has_rating,
    promoter_class,
)
from martkit.plans.common import deduplicate_headers, get_latest_customers
from martkit.sources.inputs import Source, read_table, read_tables
from martkit.sources.schemas import INSTALMENT_KEY, SALE_KEY
from martkit.sources.scratch import materialize

# Knots, in days, of the piecewise linear delay effect. The effect is constant outside this range.
_DELAY_KNOTS = (-3, 0, 2, 5, 15)

# Smoothing prior: a customer's payment history gets half weight at this many instalments.
_PRIOR_INSTALMENTS = 10


def predict_detractors(
    spark: SparkSession, source: Source, *, from_year: int = 2009
) -> DataFrame:
    """Predict each sale's detractor probability from its delivery delay, from ``from_year`` on.

    Sales without a survey response are also scored; their ``detractor`` is null.
    """
    headers = read_table(spark, source, "documento")
    cutoff = start_of_day(date(from_year, 1, 1))
    columns = (
        delivery_delay().alias("plazo"),
        (promoter_class(valid_satisfaction_score()) == "DETRACTORES").alias(
            "detractor"
        ),
    )
    training_df = deduplicate_headers(headers.where(col("fecha") < cutoff), *columns)
    delay = zeroifnull("plazo")
    spline_features = [
        greatest(lit(low), least(delay, lit(high)))
        for low, high in zip(_DELAY_KNOTS, _DELAY_KNOTS[1:])
    ]
    probability = fit_logistic_regression(
        training_df, [isnull("plazo"), *spline_features], col("detractor"), lit(1)
    )
    scoring_df = deduplicate_headers(headers.where(col("fecha") >= cutoff), *columns)
    return scoring_df.withColumn("probabilidad", probability)


def predict_late_instalments(
    spark: SparkSession, source: Source, *, year: int = 2009
) -> DataFrame:
    """Predict which instalments due in a year will be paid late or remain unpaid.

    The features are the customer's latest rating before that year and their payment history on
    instalments due before it.
    """
    instalments, headers, customers = read_tables(
        spark, source, "cronograma", "documento", "cliente"
    )
    cutoff = date(year, 1, 1)
    due_date = col("fevence")
    is_late = col("fepago").isNull() | (to_calendar_date("fepago") > due_date)

    def get_labelled_instalments(condition: Column) -> DataFrame:
        labelled_df = instalments.where(condition).select(
            *INSTALMENT_KEY, is_late.alias("atrasada")
        )
        return labelled_df.distinct().join(
            deduplicate_headers(headers, "cliente"), SALE_KEY, "left"
        )

    ratings = get_latest_customers(
        customers.where(col("fechacarga") < start_of_day(cutoff)), "calificacion"
    )
    payment_history = materialize(
        get_labelled_instalments(due_date < cutoff)
        .groupBy("cliente")
        .agg(
            count_if("atrasada").alias("late"),
            count_if(~col("atrasada")).alias("punctual"),
        )
        .join(ratings, "cliente", "full")
    )
    # Instalments with a null customer inform the base rate, but are not a single payer's history.
    late_count, on_time_count = (
        zeroifnull(when(col("cliente").isNotNull(), col(name)))
        for name in ("late", "punctual")
    )
    features = [
        *(has_rating("calificacion", letter) for letter in "ABC"),
        *(
            F.round(n / (late_count + on_time_count + _PRIOR_INSTALMENTS), 2)
            for n in (late_count, on_time_count)
        ),
    ]
    probability = fit_logistic_regression(
        _build_leave_one_out_samples(payment_history),
        features,
        col("atrasada"),
        col("cases"),
    )
    return (
        get_labelled_instalments(due_date.between(cutoff, date(year, 12, 31)))
        .join(payment_history, "cliente", "left")
        .select(*INSTALMENT_KEY, "atrasada", probability.alias("probabilidad"))
    )


def fit_logistic_regression(
    df: DataFrame, features: Sequence[Column], label: Column, weight: Column
) -> Column:
    """Fit a logistic regression and return its predicted probability as a column expression.

    Rows with a null label are ignored, and null features are treated as 0. Features should have low
    cardinality: identical rows are first aggregated into weighted samples, so the data is scanned
    once and the optimizer iterates over a small table.
    """
    features = [zeroifnull(feature.cast("double")) for feature in features]
    samples = materialize(
        df.where(label.isNotNull() & (weight > 0))
        .groupBy(array(*features).alias("values"), label.cast("int").alias("label"))
        .agg(F.sum(weight).alias("weight"))
    )
    class_totals = dict(samples.groupBy("label").agg(F.sum("weight")).collect())
    if len(class_totals) < 2:
        # Fitting needs both classes; fall back to Laplace's rule of succession.
        return lit((class_totals.get(1, 0) + 1) / (sum(class_totals.values()) + 2))
    estimator = LogisticRegression(
        weightCol="weight", regParam=0.001, maxIter=50, tol=1e-5
    )
    model = estimator.fit(samples.withColumn("features", array_to_vector("values")))
    log_odds = sum(
        (
            feature * float(coefficient)
            for feature, coefficient in zip(features, model.coefficients.toArray())
        ),
        lit(model.intercept),
    )
    return 1 / (1 + exp(-log_odds))


def _build_leave_one_out_samples(payment_history: DataFrame) -> DataFrame:
    """Expand each history into late and on-time samples whose counts exclude their own payment."""
    is_late = col("atrasada")
    return payment_history.withColumn(
        "atrasada", explode(lit([True, False]))
    ).withColumns(
        {
            "cases": when(is_late, col("late")).otherwise(col("punctual")),
            "late": col("late") - is_late.cast("int"),
            "punctual": col("punctual") - (~is_late).cast("int"),
        }
    )
