"""Estimate incremental revenue per paid channel and optimize each store group's budget.

Daily revenue is modelled as a baseline (weekday and trend) plus, for each channel,

    ceiling * adstock / (adstock + half_effect)

where `adstock` is the channel's spend with geometric carry-over. Spark aggregates orders and
costs to one row per store group, day and channel, and the groups are then fitted in parallel.
Groups with a short history use each channel's pooled return from the other groups as a prior.
"""

import sys
from dataclasses import dataclass, replace
from datetime import date
from itertools import product

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, unix_date, when

from martwright.functions.money import zero_if_null, safe_divide
from martwright.operators.skew import lookup_join
from martwright.plans.channel_days import build_channel_entries
from martwright.settings import FIRST_ORDER_DATE, RUN_DATE
from martwright.sources import Source
from martwright.storage import materialize

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Search grid for each channel: the fraction of adstock carried over to the next day, and the
# half-saturation point as a multiple of the channel's mean spend on days with positive spend.
_ADSTOCK_RATES = (0.0, 0.3, 0.6, 0.8)
_HALF_SATURATION_POINTS = (0.5, 1.0, 2.0, 4.0)
_BACKFIT_ITERATIONS = 8

# Minimum history needed to separate channel effects without pooling across store groups.
_MIN_DAYS = 56

# Hold out the last fifth of the days to check whether the channels improve on the baseline.
_HOLDOUT_DIVISOR = 5

# Keep proposed spend within this factor of current spend, where the data supports the curve.
_MAX_BUDGET_SHIFT = 2.0

_RESULT_DDL = """
    store_group string, channel string, days int, spend double, added_revenue double,
    return_on_spend double, carry_over double, half_effect_spend double, marginal_return double,
    daily_spend double, proposed_daily_spend double, expected_daily_gain double,
    holdout_error_reduction double, is_pooled boolean
"""


def marketing_mix_model(
    spark: SparkSession,
    source: Source,
    run_date: date = RUN_DATE,
    first_order_date: date = FIRST_ORDER_DATE,
) -> DataFrame:
    """Estimate revenue lift, response curve and optimal daily spend per store group and channel."""
    channel_days = build_channel_entries(
        spark, source, run_date, first_order_date
    ).where((col("date") >= lit(first_order_date)) & (col("date") < lit(run_date)))
    return fit_marketing_mix(channel_days)


def fit_marketing_mix(channel_days: DataFrame) -> DataFrame:
    """Fit the model to rows of `store_group`, `date`, `channel`, `grand_total` and `cost`.

    A store's proposed spend sums to its current daily budget. `holdout_error_reduction` is the
    relative reduction in holdout squared error versus the baseline; the budget is reallocated only
    if it is positive. `is_pooled` marks fits that use priors from other stores; their effects are
    null for channels without a prior. `spend` is net of refunds, but negative daily spend is
    clipped to zero when computing adstock.
    """
    paid_channel = when(col("cost") != 0, col("channel"))
    store_window = Window.partitionBy("store_group")
    daily_totals = materialize(
        channel_days.where(col("store_group").isNotNull())
        .groupBy(
            "store_group", unix_date("date").alias("day"), paid_channel.alias("channel")
        )
        .agg(
            zero_if_null(F.sum("grand_total")).cast("double").alias("revenue"),
            zero_if_null(F.sum("cost")).cast("double").alias("spend"),
        )
        .withColumn(
            "days",
            F.max("day").over(store_window) - F.min("day").over(store_window) + 1,
        )
    )

    def fit_store_groups(rows: DataFrame) -> DataFrame:
        return rows.groupBy("store_group").applyInPandas(_fit_store, _RESULT_DDL)

    unpooled_fits = materialize(
        fit_store_groups(daily_totals.where(col("days") >= _MIN_DAYS))
    )
    gross_spend = col("daily_spend") * col("days")
    priors = unpooled_fits.groupBy("channel").agg(
        safe_divide(F.sum("added_revenue"), F.sum(gross_spend)).alias("pooled_return"),
        safe_divide(F.sum(gross_spend * col("carry_over")), F.sum(gross_spend)).alias(
            "pooled_carry_over"
        ),
    )
    short_history_df = lookup_join(
        daily_totals.where(col("days") < _MIN_DAYS), priors, ["channel"], "left"
    )
    return unpooled_fits.unionByName(fit_store_groups(short_history_df))


@dataclass(frozen=True)
class _ResponseCurve:
    carry_over: float
    half_effect: float
    ceiling: float = 1.0

    def at(self, adstock: np.ndarray | float) -> np.ndarray | float:
        return self.ceiling * adstock / (adstock + self.half_effect)

    def slope(self, adstock: float) -> float:
        return self.ceiling * self.half_effect / (adstock + self.half_effect) ** 2

    def over_time(self, spend: np.ndarray) -> np.ndarray:
        weights = (1 - self.carry_over) * self.carry_over ** np.arange(len(spend))
        return self.at(np.convolve(spend, weights[weights > 1e-9])[: len(spend)])


def _fit_store(rows: pd.DataFrame) -> pd.DataFrame:
    paid_rows = rows[rows["channel"].notna()]
    if paid_rows.empty:
        return pd.DataFrame()
    days = np.arange(rows["day"].min(), rows["day"].max() + 1)
    revenue = (
        rows.groupby("day")["revenue"].sum().reindex(days, fill_value=0).to_numpy()
    )
    by_channel = paid_rows.pivot(
        index="channel", columns="day", values="spend"
    ).reindex(columns=days)
    spend = by_channel.fillna(0).clip(lower=0).to_numpy()
    net_spend = by_channel.sum(axis=1).to_numpy()
    controls = np.column_stack([np.eye(7)[days % 7], np.linspace(0, 1, len(days))])

    is_pooled = len(days) < _MIN_DAYS
    error_reduction = _holdout_error_reduction(spend, revenue, controls)
    if is_pooled:
        priors = (
            paid_rows.groupby("channel")[["pooled_return", "pooled_carry_over"]]
            .first()
            .to_numpy()
        )
        curves = _fit_with_priors(spend, revenue, controls, priors)
    else:
        curves = _fit_curves(spend, revenue, controls)
    daily_spend = spend.mean(axis=1)
    proposed_spend = (
        _optimize_budget(curves, daily_spend) if error_reduction > 0 else daily_spend
    )
    valid_mask = np.where(
        (daily_spend > 0) & np.isfinite([curve.ceiling for curve in curves]), 1, np.nan
    )
    added_revenue = valid_mask * _channel_effects(curves, spend).sum(axis=1)
    return pd.DataFrame(
        {
            "store_group": rows["store_group"].iloc[0],
            "channel": by_channel.index,
            "days": len(days),
            "spend": net_spend,
            "added_revenue": added_revenue,
            "return_on_spend": added_revenue
            / np.where(net_spend > 0, net_spend, np.nan),
            "carry_over": valid_mask * [curve.carry_over for curve in curves],
            "half_effect_spend": valid_mask * [curve.half_effect for curve in curves],
            "marginal_return": valid_mask
            * [curve.slope(current) for curve, current in zip(curves, daily_spend)],
            "daily_spend": daily_spend,
            "proposed_daily_spend": proposed_spend,
            "expected_daily_gain": [
                curve.at(proposed) - curve.at(current)
                for curve, current, proposed in zip(curves, daily_spend, proposed_spend)
            ],
            "holdout_error_reduction": error_reduction,
            "is_pooled": is_pooled,
        }
    )


def _channel_effects(curves: list[_ResponseCurve], spend: np.ndarray) -> np.ndarray:
    return np.array([curve.over_time(series) for curve, series in zip(curves, spend)])


def _mean_positive_spend(spend: np.ndarray) -> list[float]:
    return [series[series > 0].mean() if series.any() else 1.0 for series in spend]


def _remove_baseline(series: np.ndarray, controls: np.ndarray) -> np.ndarray:
    return series - (controls @ np.linalg.lstsq(controls, series.T)[0]).T


def _fit_with_priors(
    spend: np.ndarray, revenue: np.ndarray, controls: np.ndarray, priors: np.ndarray
) -> list[_ResponseCurve]:
    """Fit response curves by a Bayesian update of the pooled returns with the store's own data.

    The prior standard deviation equals the pooled return, with a minimum of 1. A channel without
    a pooled return gets a NaN ceiling.
    """
    returns, carry_overs = np.nan_to_num(priors).T
    unit_curves = [
        _ResponseCurve(*params)
        for params in zip(carry_overs, _mean_positive_spend(spend))
    ]
    effects = _channel_effects(unit_curves, spend)
    ceiling_per_return = spend.sum(axis=1) / np.maximum(effects.sum(axis=1), 1e-9)
    responses = _remove_baseline(effects * ceiling_per_return[:, None], controls)

    residuals = _remove_baseline(revenue, controls) - returns @ responses
    noise_variance = max(
        residuals @ residuals / max(len(revenue) - controls.shape[1], 1), 1.0
    )
    precision = responses @ responses.T + np.diag(
        noise_variance / np.maximum(returns, 1) ** 2
    )
    returns = np.maximum(
        priors[:, 0] + np.linalg.solve(precision, responses @ residuals), 0
    )
    return [
        replace(curve, ceiling=ceiling)
        for curve, ceiling in zip(unit_curves, returns * ceiling_per_return)
    ]


def _fit_curves(
    spend: np.ndarray, revenue: np.ndarray, controls: np.ndarray
) -> list[_ResponseCurve]:
    """Backfit each channel's curve to the residuals of the baseline and the other channels."""
    mean_spend = _mean_positive_spend(spend)
    curves = [_ResponseCurve(0.0, mean, ceiling=0.0) for mean in mean_spend]
    candidate_curves = [
        [
            _ResponseCurve(rate, mean * multiplier)
            for rate, multiplier in product(_ADSTOCK_RATES, _HALF_SATURATION_POINTS)
        ]
        for mean in mean_spend
    ]
    responses = [
        _remove_baseline(
            np.array([curve.over_time(series) for curve in candidates]), controls
        )
        for candidates, series in zip(candidate_curves, spend)
    ]
    target = _remove_baseline(revenue, controls)
    contributions = np.zeros_like(spend)
    for _, (channel, candidates) in product(
        range(_BACKFIT_ITERATIONS), enumerate(responses)
    ):
        dot_products = candidates @ (
            target - contributions.sum(axis=0) + contributions[channel]
        )
        ceilings = np.maximum(dot_products, 0) / np.maximum(
            (candidates**2).sum(axis=1), 1e-9
        )
        best = np.argmax(ceilings * dot_products)
        curves[channel] = replace(
            candidate_curves[channel][best], ceiling=ceilings[best]
        )
        contributions[channel] = ceilings[best] * candidates[best]
    return curves


def _holdout_error_reduction(
    spend: np.ndarray, revenue: np.ndarray, controls: np.ndarray
) -> float:
    train_size = len(revenue) - len(revenue) // _HOLDOUT_DIVISOR

    def compute_holdout_error(series: np.ndarray) -> float:
        baseline_coefs = np.linalg.lstsq(controls[:train_size], series[:train_size])[0]
        return (
            (series[train_size:] - controls[train_size:] @ baseline_coefs) ** 2
        ).sum()

    if (
        train_size < _MIN_DAYS
        or (baseline_error := compute_holdout_error(revenue)) == 0
    ):
        return np.nan
    curves = _fit_curves(
        spend[:, :train_size], revenue[:train_size], controls[:train_size]
    )
    return (
        1
        - compute_holdout_error(revenue - _channel_effects(curves, spend).sum(axis=0))
        / baseline_error
    )


def _optimize_budget(
    curves: list[_ResponseCurve], daily_spend: np.ndarray
) -> np.ndarray:
    """Reallocate the current budget to equalize marginal returns across channels."""
    half_effect = np.array([curve.half_effect for curve in curves])
    scale = np.sqrt([curve.ceiling * curve.half_effect for curve in curves])
    has_effect = scale > 0
    if not has_effect.any():
        return daily_spend
    min_spend = daily_spend / _MAX_BUDGET_SHIFT
    max_spend = daily_spend * _MAX_BUDGET_SHIFT

    # At a common marginal return of 1 / level**2, a channel's spend is scale * level - half_effect.
    # Spend is piecewise linear in the level, with breakpoints where a channel reaches a bound.
    breakpoints = [
        (bound + half_effect)[has_effect] / scale[has_effect]
        for bound in (min_spend, max_spend)
    ]
    levels = np.sort(np.concatenate(breakpoints))
    budgets = np.clip(np.outer(levels, scale) - half_effect, min_spend, max_spend).sum(
        axis=1
    )
    allocation = np.clip(
        np.interp(daily_spend.sum(), budgets, levels) * scale - half_effect,
        min_spend,
        max_spend,
    )

    # Allocate any budget left over by the spend caps pro rata to the channels with no effect.
    if daily_spend[~has_effect].any():
        allocation[~has_effect] += (
            (daily_spend.sum() - allocation.sum())
            * daily_spend[~has_effect]
            / daily_spend[~has_effect].sum()
        )
    return allocation
