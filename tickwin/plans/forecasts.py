"""Forecasts of each symbol's next ten minutes, evaluated on the latest 20% of windows.

An example is a window in which a symbol has ticks, directly following another such window. Features
use only earlier windows, and all training examples precede the holdout set. Each model is shared by
all symbols, so thinly traded symbols benefit from the data of active ones. The transforms expect
the output of ``filter_positive_price_ticks``; the optional ``since`` overrides the holdout start.
"""

from pyspark.ml import Estimator
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    exp,
    expm1,
    floor,
    get,
    greatest,
    lit,
    log,
    log1p,
    signum,
    sort_array,
    tanh,
    try_divide,
    when,
)

from tickwin.functions.metrics import relative_return
from tickwin.functions.times import (
    MINUTES_PER_HOUR,
    floor_time,
    period_number,
    shift_time,
)
from tickwin.operators.series import in_own_block, assign_blocks_with_time_lookback
from tickwin.operators.ticks import filter_positive_price_ticks
from tickwin.operators.windows import TUMBLING, get_time_bounds, compute_window_totals
from tickwin.sources.tables import read_tick_history
from tickwin.workspace import materialize

# The latest 1 / HOLDOUT_DIVISOR of distinct window starts form the holdout set.
HOLDOUT_DIVISOR = 5

_STEP_MINUTES = TUMBLING.size_minutes
_LOOKBACK_MINUTES = 4 * MINUTES_PER_HOUR


def _lookback_window(minutes: int) -> WindowSpec:
    """Return a per-symbol window spec over the preceding ``minutes``, excluding the current row."""
    return (
        Window.partitionBy("symbol", "block")
        .orderBy("minute")
        .rangeBetween(-minutes, -1)
    )


def _build_examples(
    totals: DataFrame, label: Column, features: list[Column]
) -> DataFrame:
    examples = (
        assign_blocks_with_time_lookback(totals, "window_start", _LOOKBACK_MINUTES)
        .withColumn("minute", period_number("window_start"))
        .withColumns(
            {
                "inputs": array(*features),
                "follows": count("*").over(_lookback_window(_STEP_MINUTES)) > 0,
            }
        )
        .filter(col("follows") & in_own_block("window_start"))
        .select(
            "window_start",
            "symbol",
            "minute",
            label.cast("double").alias("label"),
            "inputs",
        )
    )
    return materialize(examples, "examples")


def _is_holdout(examples: DataFrame) -> Column:
    """Flag the latest window starts. Collecting the starts is safe: at most 144 exist per day."""
    window_starts = sort_array(collect_list("minute"), asc=False)
    training_cutoff = get(
        window_starts, floor(count("*") / HOLDOUT_DIVISOR).cast("int")
    )
    return col("minute") > lit(
        examples.select("minute").distinct().agg(training_cutoff).first()[0]
    )


def _fit_and_score_holdout(
    examples: DataFrame, estimator: Estimator, since: Column | None
) -> DataFrame:
    """Fit a linear model on the earlier examples and return the holdout set with its ``score``."""
    is_holdout = (
        _is_holdout(examples) if since is None else col("window_start") >= since
    )
    holdout = examples.filter(is_holdout)
    training = examples.filter(~is_holdout)
    if holdout.isEmpty() or training.isEmpty():
        return holdout.limit(0).withColumn("score", lit(0.0))
    model = estimator.fit(
        training.select("label", array_to_vector("inputs").alias("features"))
    )
    terms = [
        float(weight) * col("inputs")[i] for i, weight in enumerate(model.coefficients)
    ]
    return holdout.withColumn("score", sum(terms, lit(model.intercept)))


def forecast_volume(ticks: DataFrame, since: Column | None = None) -> DataFrame:
    """Return the ``actual`` and ``predicted`` ln(1 + absolute volume) for the holdout windows.

    Uses ridge regression on the symbol's recent volumes, tick counts and typical volume per tick.
    The last two distinguish a sustained rise in trading from a single very large tick.
    """
    avg_log_volume = avg(log1p(F.abs("volume"))).alias("tick_size")
    totals = compute_window_totals(ticks, TUMBLING, avg_log_volume).withColumns(
        {"level": log1p("abs_volume"), "activity": log("tick_count")}
    )
    features = [
        avg(metric).over(_lookback_window(minutes))
        for metric in ("level", "activity", "tick_size")
        for minutes in (_STEP_MINUTES, MINUTES_PER_HOUR, _LOOKBACK_MINUTES)
    ]
    scored = _fit_and_score_holdout(
        _build_examples(totals, col("level"), features),
        LinearRegression(regParam=0.002, solver="normal"),
        since,
    )
    return scored.selectExpr(
        "window_start", "symbol", "label AS actual", "score AS predicted"
    )


def forecast_direction(ticks: DataFrame, since: Column | None = None) -> DataFrame:
    """Return each holdout window's predicted profit ``probability`` and its outcome, ``went_up``.

    Uses logistic regression on the symbol's momentum and how often its return is zero. All
    features are bounded, so a price outlier cannot distort the fit.
    """
    tick_direction = signum(col("close") - col("open"))
    in_second_half = floor_time("ts", _STEP_MINUTES // 2) != floor_time(
        "ts", _STEP_MINUTES
    )
    totals = (
        compute_window_totals(
            ticks,
            TUMBLING,
            avg(tick_direction).alias("tick_moves"),
            coalesce(avg(when(in_second_half, tick_direction)), lit(0.0)).alias(
                "late_moves"
            ),
        )
        .withColumn("gain", relative_return())
        .withColumn("direction", signum("gain"))
    )

    def trailing_mean(metric: str | Column, minutes: int) -> Column:
        return avg(metric).over(_lookback_window(minutes))

    scaled_return = try_divide(
        trailing_mean("gain", _STEP_MINUTES),
        2 * trailing_mean(F.abs("gain"), _LOOKBACK_MINUTES),
    )
    features = [
        *[
            trailing_mean(metric, _STEP_MINUTES)
            for metric in ("direction", "tick_moves", "late_moves")
        ],
        tanh(coalesce(scaled_return, lit(0.0))),
        trailing_mean("direction", MINUTES_PER_HOUR),
        trailing_mean("direction", _LOOKBACK_MINUTES),
        trailing_mean(F.abs("direction"), _LOOKBACK_MINUTES),
    ]
    scored = _fit_and_score_holdout(
        _build_examples(totals, col("direction") > 0, features),
        LogisticRegression(regParam=0.01, family="binomial", tol=1e-5),
        since,
    )
    return scored.select(
        "window_start",
        "symbol",
        (col("label") > 0).alias("went_up"),
        (1 / (1 + exp(-col("score")))).alias("probability"),
    )


def forecast_current_window(ticks: DataFrame) -> DataFrame:
    """Forecast volume and direction for the window containing the latest ``received_at``.

    Trains on all earlier windows and returns one row per symbol with ticks in the previous window.
    """
    _, last_received_at = get_time_bounds(ticks, "received_at")
    window_start = floor_time(last_received_at, _STEP_MINUTES)
    past_ticks = ticks.filter(col("ts") < window_start)
    active_symbols = (
        past_ticks.filter(col("ts") >= shift_time(window_start, -_STEP_MINUTES))
        .select("symbol")
        .distinct()
    )
    # Add placeholder ticks with null amounts so the current window yields unlabeled examples.
    padded = past_ticks.unionByName(
        active_symbols.withColumn("ts", window_start), allowMissingColumns=True
    )
    return (
        forecast_volume(padded, since=window_start)
        .join(
            forecast_direction(padded, since=window_start), ["window_start", "symbol"]
        )
        .select(
            "window_start",
            "symbol",
            greatest(expm1("predicted"), lit(0.0)).alias("likely_volume"),
            col("probability").alias("profit_probability"),
        )
    )


def learn_next_window_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predicted and actual log volume per symbol for the last 20% of ten-minute windows."""
    return forecast_volume(
        filter_positive_price_ticks(read_tick_history(spark, data_dir))
    )


def learn_profit_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the profit probability and actual outcome for the last 20% of ten-minute windows."""
    return forecast_direction(
        filter_positive_price_ticks(read_tick_history(spark, data_dir))
    )


def next_window_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each active symbol's volume and profit probability for the current window."""
    return forecast_current_window(
        filter_positive_price_ticks(read_tick_history(spark, data_dir))
    )
