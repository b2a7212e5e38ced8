import numpy as np
import pyarrow as pa
import pytest
from warpweft.decomposition.narrow import principal_components
from warpweft.frames import create_small_df


def make_vectors_df(spark, values):
    return create_small_df(
        spark,
        enumerate(np.array(values, dtype=float).tolist()),
        "i long, vec array<double>",
    )


def test_variance_is_numerically_stable_with_large_means(spark):
    noise = np.random.default_rng(0).integers(5, size=(20, 3))
    pca = principal_components(make_vectors_df(spark, noise + 1e12), 3, 3)
    np.testing.assert_allclose(pca.variances, np.linalg.eigvalsh(np.cov(noise.T))[::-1])


def test_variance_share_is_null_for_constant_rows(spark):
    components_df = principal_components(
        make_vectors_df(spark, [[0.1, 0.7]] * 3), 2, 2
    ).table(spark)
    assert [(row.variance, row.variance_share) for row in components_df.collect()] == [
        (0.0, None)
    ] * 2


def assert_leading_components(dense, result_df, n_components):
    table = result_df.toArrow().sort_by(
        [("component", "ascending"), ("j", "ascending")]
    )
    assert table["j"].to_pylist() == dense.cols * n_components
    loadings, variances = (
        table[name].to_numpy().reshape(n_components, -1)
        for name in ("loading", "variance")
    )
    covariance = np.cov(dense.a.T)

    assert (variances == variances[:, :1]).all() and (
        np.diff(variances[:, 0]) <= 0
    ).all()
    np.testing.assert_allclose(loadings @ loadings.T, np.eye(n_components), atol=1e-7)
    np.testing.assert_allclose(
        variances[:, 0],
        np.diag(loadings @ covariance @ loadings.T),
        rtol=1e-7,
        atol=1e-10,
    )
    np.testing.assert_allclose(
        variances[:, 0],
        np.linalg.eigvalsh(covariance)[::-1][:n_components],
        rtol=0.05,
        atol=1e-9,
    )
