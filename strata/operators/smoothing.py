"""Steadier estimates for single locations, and shifts of level in their series.

Both work on the current version of each estimate with its standard error. What is gathered in
one row is bounded by the survey's design: one estimate per location code, or one per year.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.operators.revisions import measured_estimates, yearly_estimates
from strata.schema import ESTIMATE_KEY

MAX_STEPS = 100


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is worked out once, however often ``body`` names it."""
    return F.transform(F.array(value), body)[0]


def _sum(points: Column, term: Callable[[Column], Column]) -> Column:
    return F.aggregate(points, F.lit(0.0), lambda total, p: total + term(p))


def _pooled_mean(points: Column, between: Column) -> Column:
    """Mean weighted by the inverse of each point's whole variance, ``between`` included."""
    weight = lambda p: 1 / (between + p["se"] * p["se"])
    return _sum(points, lambda p: p["value"] * weight(p)) / _sum(points, weight)


def variance_between(points: Column) -> Column:
    """Variance between the points (structs of ``value`` and ``se``) beyond their standard errors.

    It is where the weighted squares about the pooled mean add up to one less than the number of
    points, or 0 if they don't exceed it at 0. The sum's reciprocal is a rising, concave function of the variance, so
    Newton's steps from 0 approach the solution from below without ever passing it.
    """
    freedom = F.size(points) - 1
    start = F.struct(F.lit(0.0).alias("variance"), F.lit(False).alias("done"))

    def stepped(state: Column) -> Column:
        variance = state["variance"]
        weight = lambda p: 1 / (variance + p["se"] * p["se"])
        squares = lambda mean: _sum(points, lambda p: weight(p) * F.pow(p["value"] - mean, F.lit(2.0)))
        slope = lambda mean: _sum(points, lambda p: F.pow(weight(p) * (p["value"] - mean), F.lit(2.0)))
        step = _let(_pooled_mean(points, variance), lambda mean: _let(squares(mean), lambda q: F.when((freedom > 0) & (q > freedom), q * (q / freedom - 1) / slope(mean)).otherwise(0.0)))
        return _let(step, lambda s: F.struct((variance + s).alias("variance"), (s <= variance * 1e-15).alias("done")))

    return F.aggregate(F.sequence(F.lit(1), F.lit(MAX_STEPS)), start, lambda state, _: F.when(state["done"], state).otherwise(stepped(state)), lambda state: state["variance"])


def small_area_usage(df: DataFrame) -> DataFrame:
    """Each published percentage drawn towards the same figure of all locations, the more so the less certain it is.

    How far depends on its standard error and on how much the locations really differ. A figure
    that only one location publishes keeps its value.
    """
    group = [c for c in ESTIMATE_KEY if c != "LocationAbbr"]
    counted = measured_estimates(df).where(F.col("value").between(0, 100))
    # Sorted, so that sums don't depend on the order in which rows arrive.
    grouped = counted.groupBy(*group).agg(F.sort_array(F.collect_list(F.struct("LocationAbbr", "value", "se"))).alias("points"))
    fitted = grouped.withColumn("between", variance_between(F.col("points"))).withColumn("group_mean", _pooled_mean(F.col("points"), F.col("between")))
    each = fitted.select(*group, "between", "group_mean", F.size("points").alias("n_locations"), F.inline("points"))
    noise = F.col("se") * F.col("se")
    smoothed = (F.col("between") * F.col("value") + noise * F.col("group_mean")) / (F.col("between") + noise)
    return each.select(*ESTIMATE_KEY, "value", F.when(F.col("n_locations") == 1, F.col("value")).otherwise(smoothed).alias("smoothed"), "group_mean", "n_locations")


def _best_runs(points: Column, penalty: float) -> Column:
    """First positions (from 1) of the runs that cut a series at the least total cost.

    Every end position is reached from the best way to end just before its last run. The last run grows
    backwards one estimate at a time, which updates its mean and squares. Totals within 1e-9 are equal; then
    fewer runs win, then earlier first positions.
    """
    way = "struct<runs: int, starts: array<int>, total: double>"
    none = F.struct(F.lit(0).alias("runs"), F.array().cast("array<int>").alias("starts"), F.lit(0.0).alias("total"))

    def ways_to(end: Column, best: Column) -> Column:
        """All ways to end a run at ``end``, one for each first position of the run."""
        start = F.struct(F.lit(0.0).alias("weight"), F.lit(0.0).alias("mean"), F.lit(0.0).alias("squares"), F.array().cast(f"array<{way}>").alias("ways"))

        def longer(run: Column, first: Column) -> Column:
            p = F.element_at(points, first)
            weight, off = 1 / (p["se"] * p["se"]), p["value"] - run["mean"]
            mean = run["mean"] + off * weight / (run["weight"] + weight)
            squares = run["squares"] + weight * off * (p["value"] - mean)
            before = F.element_at(best, first)  # the best way to end just before this run
            found = F.struct((before["runs"] + 1).alias("runs"), F.array_append(before["starts"], first).alias("starts"), (before["total"] + squares + penalty).alias("total"))
            return F.struct((run["weight"] + weight).alias("weight"), mean.alias("mean"), squares.alias("squares"), F.array_append(run["ways"], found).alias("ways"))

        return F.aggregate(F.sequence(end, F.lit(1), F.lit(-1)), start, longer, lambda run: run["ways"])

    def chosen(ways: Column) -> Column:
        return _let(ways, lambda some: _let(F.array_min(F.transform(some, lambda w: w["total"])), lambda least: F.array_min(F.filter(some, lambda w: w["total"] <= least + 1e-9))))

    reached = F.aggregate(F.sequence(F.lit(1), F.size(points)), F.array(none).cast(f"array<{way}>"), lambda best, end: F.array_append(best, chosen(ways_to(end, best))))
    return F.element_at(reached, -1)["starts"]


def usage_change_points(df: DataFrame, penalty: float = 10.0) -> DataFrame:
    """The years in which a published series moved to a new level, with the levels before and after.

    A series is cut into runs so that the squared distances from the runs' means, in units of the standard errors,
    plus ``penalty`` for each run are least. Years without an estimate are skipped over.
    """
    series = [c for c in ESTIMATE_KEY if c != "YEAR"]
    grouped = yearly_estimates(df).groupBy(*series).agg(F.sort_array(F.collect_list(F.struct("YEAR", "value", "se"))).alias("points"))
    cut = grouped.withColumn("starts", _best_runs(F.col("points"), penalty)).where(F.size("starts") > 1)
    ends = F.concat(F.slice("starts", 2, F.size("starts")), F.array(F.size("points") + 1))
    runs = F.zip_with("starts", ends, lambda a, b: F.slice("points", a, b - a))
    levels = cut.withColumn("runs", F.transform(runs, lambda r: F.struct(r[0]["YEAR"].alias("YEAR"), _pooled_mean(r, F.lit(0.0)).alias("level"), F.size(r).alias("n_years"))))
    shifts = levels.select(*series, F.explode(F.arrays_zip(F.slice("runs", 1, F.size("runs") - 1).alias("old"), F.slice("runs", 2, F.size("runs")).alias("new"))).alias("shift"))
    return shifts.select(F.col("shift.new.YEAR").alias("YEAR"), *series, F.col("shift.old.level").alias("old_level"), F.col("shift.new.level").alias("new_level"), F.col("shift.new.n_years").alias("n_years")).select(
        *ESTIMATE_KEY, "old_level", "new_level", "n_years"
    )
