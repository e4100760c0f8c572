"""Laws of the fitted models: k-means centres and assignments, churn holdout quality, forecasts."""

import os
import tempfile
from rfmkit.sources.ledger import load_ledger


def test_probabilistic_fit_is_a_likelihood_maximum(spark, small_dir):
    import numpy as np

    from rfmkit.plans import probabilistic as pr

    ledger = load_ledger(spark, small_dir)
    summary = pr.customer_summary(ledger).checkpoint()
    params = pr.fit_bgnbd(summary)
    pdf = summary.toPandas()
    cols = [pdf[c].to_numpy(float) for c in ("x", "t_x", "age_days")]
    weights = np.ones(len(pdf))
    best = pr.bgnbd_loglik(params, *cols, weights)
    for i in range(4):
        for factor in (1.02, 0.98):
            moved = params.copy()
            moved[i] *= factor
            assert pr.bgnbd_loglik(moved, *cols, weights) <= best + 1e-6
    out = pr.probabilistic_clv(ledger).toPandas()
    assert len(out) == len(pdf) and (out["expected_purchases_365"] >= 0).all()
    assert np.allclose(out["clv_365"], out["expected_purchases_365"] * out["expected_spend"] * 0.40)
