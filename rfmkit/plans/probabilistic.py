"""Probabilistic CLV: a beta-geometric / negative-binomial purchase model and a gamma-gamma spend model.

Each customer is summarised by x (repeat purchase days), t_x (days from the
first to the last purchase day), T (days from the first purchase day to the
anchor) and, for repeat buyers, the mean daily revenue over repeat days.
Both models are fitted by maximum likelihood. The likelihood is a sum over
customers, so customers are grouped by their summary, and each optimiser
step is one Spark pass that evaluates the log-likelihood of a batch of
parameter vectors (the current point, its finite-difference neighbours or a
line of trial steps) per partition and adds the partial sums. The driver
keeps only the parameters.

Formulas follow Fader, Hardie and Lee, "Counting your customers the easy way"
(2005) and "RFM and CLV: using iso-value curves" (2005).
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StructField, StructType

from rfmkit.functions.money import line_amount
from rfmkit.plans import profile as prof

HORIZON_DAYS = 365
MARGIN = 0.40

# The likelihood functions below run on executors; ship them by value so that
# executors need no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def customer_summary(ledger: DataFrame) -> DataFrame:
    """Per customer with dated valid sales: x, t_x, age_days and spend_per_day."""
    anchor = prof.anchor_day(ledger)
    daily = (
        ledger.where(prof.is_valid_sale() & F.col("invoice_ts").isNotNull())
        .groupBy("customer_id", F.to_date("invoice_ts").alias("day"))
        .agg(F.sum(line_amount()).alias("revenue"))
    )
    per = daily.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("days"),
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
        F.sum("revenue").alias("revenue"),
        F.min_by("revenue", "day").alias("first_revenue"),
    )
    x = F.col("days") - 1
    return per.select(
        "customer_id",
        x.cast(LongType()).alias("x"),
        F.datediff("last_day", "first_day").cast(IntegerType()).alias("t_x"),
        F.datediff(prof.date_literal(anchor), F.col("first_day")).cast(IntegerType()).alias("age_days"),
        F.when(x > 0, (F.col("revenue") - F.col("first_revenue")).cast(DoubleType()) / x).alias("spend_per_day"),
    )


def _gammaln(v: np.ndarray) -> np.ndarray:
    from math import lgamma

    return np.frompyfunc(lgamma, 1, 1)(v).astype(float)


def bgnbd_loglik(params: np.ndarray, x, tx, T, w) -> float:
    r, alpha, a, b = params
    a1 = _gammaln(r + x) - _gammaln(np.full_like(x, r)) + r * np.log(alpha)
    a2 = _gammaln(np.full_like(x, a + b)) + _gammaln(b + x) - _gammaln(np.full_like(x, b)) - _gammaln(a + b + x)
    a3 = -(r + x) * np.log(alpha + T)
    with np.errstate(divide="ignore", invalid="ignore"):
        a4 = np.where(x > 0, np.log(a) - np.log(np.maximum(b + x - 1, 1e-300)) - (r + x) * np.log(alpha + tx), -np.inf)
    return float(np.sum(w * (a1 + a2 + np.logaddexp(a3, a4))))


def gamma_gamma_loglik(params: np.ndarray, x, m, w) -> float:
    p, q, v = params
    px = p * x
    ll = (
        _gammaln(px + q) - _gammaln(px) - _gammaln(np.full_like(x, q)) + q * np.log(v)
        + (px - 1) * np.log(m) + px * np.log(x) - (px + q) * np.log(x * m + v)
    )
    return float(np.sum(w * ll))


def _batched_loglik(data: DataFrame, columns: list[str], loglik: Callable) -> Callable[[np.ndarray], np.ndarray]:
    """A function from a matrix of log-parameters to the log-likelihood of each row, summed by Spark."""

    out_schema = StructType([StructField("i", IntegerType()), StructField("ll", DoubleType())])

    def evaluate(log_params: np.ndarray) -> np.ndarray:
        with np.errstate(over="ignore"):
            matrix = np.exp(np.asarray(log_params, dtype=float))

        def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            sums = np.zeros(len(matrix))
            for pdf in batches:
                cols = [pdf[c].to_numpy(dtype=float) for c in columns]
                for i, row in enumerate(matrix):
                    sums[i] += loglik(row, *cols)
            yield pd.DataFrame({"i": np.arange(len(matrix), dtype="int32"), "ll": sums})

        rows = data.mapInPandas(partial, out_schema).groupBy("i").agg(F.sum("ll").alias("ll")).collect()
        result = np.full(len(matrix), -np.inf)
        for r in rows:
            value = r["ll"]
            result[r["i"]] = value if value is not None and np.isfinite(value) else -np.inf
        return result

    return evaluate


def maximise(evaluate: Callable[[np.ndarray], np.ndarray], start: np.ndarray, iterations: int = 200, tol: float = 1e-7) -> np.ndarray:
    """BFGS ascent on log-parameters with central-difference gradients, each step one batched pass."""
    x = np.asarray(start, dtype=float)
    k = len(x)
    h = 1e-5
    inv_h = np.eye(k)

    def value_and_grad(point: np.ndarray) -> tuple[float, np.ndarray]:
        probes = [point] + [point + h * e for e in np.eye(k)] + [point - h * e for e in np.eye(k)]
        vals = evaluate(np.array(probes))
        grad = (vals[1 : k + 1] - vals[k + 1 :]) / (2 * h)
        return vals[0], grad

    fx, g = value_and_grad(x)
    steps = 2.0 ** -np.arange(0, 16)
    for _ in range(iterations):
        direction = inv_h @ g
        # Cap a step at a factor of e^2 per parameter.
        direction = direction * min(1.0, 2.0 / max(np.max(np.abs(direction)), 1e-300))
        trials = np.array([x + s * direction for s in steps])
        vals = evaluate(trials)
        ok = np.where(vals >= fx + 1e-4 * steps * (g @ direction))[0]
        if len(ok) == 0:
            inv_h = np.eye(k)
            direction = g
            direction = direction * min(1.0, 2.0 / max(np.max(np.abs(direction)), 1e-300))
            trials = np.array([x + s * direction for s in steps])
            vals = evaluate(trials)
            best = int(np.argmax(vals))
            if vals[best] <= fx:
                break
            new_x = trials[best]
        else:
            new_x = trials[ok[0]]
        new_f, new_g = value_and_grad(new_x)
        s_vec, y_vec = new_x - x, -(new_g - g)
        sy = s_vec @ y_vec
        if sy > 1e-12:
            rho = 1.0 / sy
            ident = np.eye(k)
            inv_h = (ident - rho * np.outer(s_vec, y_vec)) @ inv_h @ (ident - rho * np.outer(y_vec, s_vec)) + rho * np.outer(s_vec, s_vec)
        improvement = new_f - fx
        x, fx, g = new_x, new_f, new_g
        if abs(improvement) <= tol * max(1.0, abs(fx)) and np.linalg.norm(g) <= 1e-3 * max(1.0, abs(fx)) ** 0.5:
            break
    return np.exp(x)


def fit_bgnbd(summary: DataFrame) -> np.ndarray:
    grouped = (
        summary.groupBy("x", "t_x", "age_days").agg(F.count(F.lit(1)).cast(DoubleType()).alias("w")).checkpoint(eager=True)
    )
    evaluate = _batched_loglik(grouped, ["x", "t_x", "age_days", "w"], bgnbd_loglik)
    mean_t = summary.agg(F.avg("age_days")).first()[0] or 1.0
    return maximise(evaluate, np.log([1.0, max(mean_t / 10.0, 1.0), 1.0, 1.0]))


def fit_gamma_gamma(summary: DataFrame) -> np.ndarray | None:
    repeat = summary.where(F.col("x") > 0).select(
        F.col("x").cast(DoubleType()).alias("x"), "spend_per_day", F.lit(1.0).alias("w")
    ).checkpoint(eager=True)
    if repeat.isEmpty():
        return None
    evaluate = _batched_loglik(repeat, ["x", "spend_per_day", "w"], gamma_gamma_loglik)
    return maximise(evaluate, np.log([1.0, 2.0, max(repeat.agg(F.avg("spend_per_day")).first()[0] or 1.0, 1.0)]))


def probabilistic_clv(ledger: DataFrame, horizon_days: int = HORIZON_DAYS, margin: float = MARGIN) -> DataFrame:
    """Expected purchase days in the next ``horizon_days``, expected spend and their value at ``margin``."""
    summary = customer_summary(ledger).checkpoint(eager=True)
    r, alpha, a, b = (float(v) for v in fit_bgnbd(summary))
    gg = fit_gamma_gamma(summary)
    t = float(horizon_days)
    out_schema = StructType(
        [
            StructField("customer_id", LongType()),
            StructField("x", LongType()),
            StructField("t_x", IntegerType()),
            StructField("age_days", IntegerType()),
            StructField("expected_purchases_365", DoubleType()),
            StructField("expected_spend", DoubleType()),
            StructField("clv_365", DoubleType()),
        ]
    )
    p, q, v = (float(u) for u in gg) if gg is not None else (float("nan"),) * 3

    def predict(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            x = pdf["x"].to_numpy(dtype=float)
            tx = pdf["t_x"].to_numpy(dtype=float)
            T = pdf["age_days"].to_numpy(dtype=float)
            z = t / (alpha + T + t)
            aa, bb, cc = r + x, b + x, a + b + x - 1
            term = np.ones_like(x)
            total = np.ones_like(x)
            for n in range(1, 5000):
                term = term * (aa + n - 1) * (bb + n - 1) / ((cc + n - 1) * n) * z
                total = total + term
                if np.all(np.abs(term) <= 1e-15 * np.abs(total)):
                    break
            numer = (a + b + x - 1) / (a - 1) * (1 - ((alpha + T) / (alpha + T + t)) ** (r + x) * total)
            with np.errstate(divide="ignore", invalid="ignore"):
                denom = 1 + np.where(x > 0, a / (b + x - 1) * ((alpha + T) / (alpha + tx)) ** (r + x), 0.0)
            purchases = numer / denom
            m = pdf["spend_per_day"].to_numpy(dtype=float, na_value=np.nan)
            population = p * v / (q - 1)
            spend = np.where(x > 0, p * (v + x * m) / (p * x + q - 1), population)
            yield pd.DataFrame(
                {
                    "customer_id": pdf["customer_id"].astype("int64"),
                    "x": pdf["x"].astype("int64"),
                    "t_x": pdf["t_x"].astype("int32"),
                    "age_days": pdf["age_days"].astype("int32"),
                    "expected_purchases_365": purchases,
                    "expected_spend": spend,
                    "clv_365": purchases * spend * margin,
                }
            )

    return summary.mapInPandas(predict, out_schema)
