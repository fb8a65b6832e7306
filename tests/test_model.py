"""The fitted classifier matches an independent Newton solution of the same objective."""

import numpy as np
import pytest

from heatgrid.operators import model


def _newton(Z, y, w, K, iters=100):
    n, d = Z.shape
    X = np.hstack([Z, np.ones((n, 1))])
    theta = np.zeros((K, d + 1))
    for _ in range(iters):
        s = X @ theta.T
        s -= s.max(axis=1, keepdims=True)
        P = np.exp(s)
        P /= P.sum(axis=1, keepdims=True)
        Y = np.eye(K)[y]
        G = ((P - Y) * w[:, None]).T @ X
        G[:, :d] += theta[:, :d]
        H = np.zeros((K * (d + 1), K * (d + 1)))
        for a in range(K):
            for b in range(K):
                coef = w * P[:, a] * ((a == b) - P[:, b])
                blk = (X * coef[:, None]).T @ X
                if a == b:
                    blk[:d, :d] += np.eye(d)
                H[a * (d + 1):(a + 1) * (d + 1), b * (d + 1):(b + 1) * (d + 1)] = blk
        H += 1e-10 * np.eye(H.shape[0])
        step = np.linalg.lstsq(H, G.reshape(-1), rcond=None)[0]
        theta -= step.reshape(K, d + 1)
        if np.abs(step).max() < 1e-12:
            break
    return theta


def test_coefficients_match_numpy(spark):
    rng = np.random.default_rng(3)
    n = 240
    X = rng.normal(size=(n, 3)) * [1.0, 5.0, 0.2] + [0.0, 10.0, 1.0]
    logits = X @ np.array([[1.0, 0.2, -3.0], [-1.0, 0.1, 2.0], [0.0, -0.3, 1.0]]).T
    y = np.array([rng.choice(3, p=np.exp(l) / np.exp(l).sum()) for l in logits])
    y[:5] = 2  # keep the classes unbalanced
    labels = ["High", "Low", "Medium"]
    rows = [(i, float(a), float(b), float(c), labels[k]) for i, ((a, b, c), k) in enumerate(zip(X, y))]
    df = spark.createDataFrame(rows, "point_id long, f1 double, f2 double, f3 double, UHI_Class string")
    fitted = model.fit_classifier(df, ["f1", "f2", "f3"])

    Z = (X - X.mean(axis=0)) / X.std(axis=0)
    counts = np.bincount(y, minlength=3)
    w = n / (3 * counts[y])
    theta = _newton(Z, y, w, 3)
    theta[:, -1] -= theta[:, -1].mean()
    coef = {(r["class"], r.term): r.coefficient for r in fitted.coefficients(spark).collect()}
    for k, lab in enumerate(labels):
        for j, f in enumerate(["f1", "f2", "f3"]):
            assert coef[(lab, f)] == pytest.approx(theta[k, j], abs=1e-4)
        assert coef[(lab, "intercept")] == pytest.approx(theta[k, -1], abs=1e-4)
    pred = fitted.predict(df, keep=["point_id"]).collect()
    s = np.hstack([Z, np.ones((n, 1))]) @ theta.T
    expected = s.argmax(axis=1)
    agree = sum(int(r.pred_index == expected[r.point_id]) for r in pred)
    assert agree >= n - 2


def test_single_class_is_an_error(spark):
    df = spark.createDataFrame([(1, 1.0, "Low"), (2, 2.0, "Low")], "point_id long, f1 double, UHI_Class string")
    with pytest.raises(ValueError):
        model.fit_classifier(df, ["f1"])


def test_encode_labels_sorted(spark):
    df = spark.createDataFrame([(1, "Medium"), (2, "Low"), (3, "Low"), (4, None), (5, "High")],
                               "point_id long, UHI_Class string")
    assert sorted(tuple(r) for r in model.encode_labels(df).collect()) == [("High", 0), ("Low", 1), ("Medium", 2)]


def test_balanced_weights_sum(spark):
    df = spark.createDataFrame([(i, "A" if i < 6 else "B") for i in range(8)], "point_id long, UHI_Class string")
    w = {r.point_id: r.weight for r in model.balanced_weights(df).collect()}
    assert sum(w.values()) == pytest.approx(8)
    assert w[0] == pytest.approx(8 / (2 * 6)) and w[7] == pytest.approx(8 / (2 * 2))


def test_feature_importance_parses_radius_and_ranks(spark):
    coefs = spark.createDataFrame(
        [
            ("High", "bldg_count_50m", -0.5, 1.0, 1.0),
            ("High", "road_len_m_200m", 1.5, 1.0, 1.0),
            ("High", "plain", 0.0, 1.0, 1.0),
            ("High", "intercept", 3.0, None, None),
            ("Low", "bldg_count_50m", 2.0, 1.0, 1.0),
            ("Low", "road_len_m_200m", -2.0, 1.0, 1.0),
        ],
        "class string, term string, coefficient double, mean double, std double",
    )
    rows = {(r["class"], r.feature): r for r in model.feature_importance(coefs).collect()}
    assert set(rows) == {("High", "bldg_count_50m"), ("High", "road_len_m_200m"), ("High", "plain"),
                         ("Low", "bldg_count_50m"), ("Low", "road_len_m_200m")}
    hi = rows[("High", "road_len_m_200m")]
    assert (hi.kind, hi.radius_m, hi.importance, hi.share, hi["rank"]) == ("road_len_m", 200, 1.5, 0.75, 1)
    assert rows[("High", "plain")].radius_m is None and rows[("High", "plain")].kind == "plain"
    # Equal magnitudes rank by feature name.
    assert rows[("Low", "bldg_count_50m")]["rank"] == 1 and rows[("Low", "road_len_m_200m")]["rank"] == 2
    assert rows[("Low", "bldg_count_50m")].share == 0.5
