"""Disproportionality measures against answers worked from their definitions."""

import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from adrsignal.functions.special import fisher_exact_two_sided, gamma_cdf, lgamma, digamma
from adrsignal.operators import signals

CELLS = [(20, 80, 100, 9800), (3, 97, 30, 870), (10, 90, 100, 900), (5, 45, 0, 950), (3, 1, 1, 3)]

# (ror, ror_low, ror_high, prr, prr_low, prr_high, haldane_ror, ic, ic025)
EXPECTED = {
    (20, 80, 100, 9800): (24.5, 14.447996, 41.545555, 19.8, 12.779669, 30.676851, 24.833627,
                          3.583100, 2.837610),
    (3, 97, 30, 870): (0.896907, 0.268731, 2.993485, 0.9, 0.279689, 2.896079, 1.024548,
                       -0.138748, -1.776989),
    (10, 90, 100, 900): (1.0, 0.503978, 1.984212, 1.0, 0.539723, 1.852803, 1.039581,
                         -0.008093, -0.971399),
    (5, 45, 0, 950): (None, None, None, None, None, None, 229.791209, 2.824109, 1.043512),
    (3, 1, 1, 3): (9.0, 0.366615, 220.940001, 3.0, 0.501268, 17.954474, 5.444444, 0.723291,
                   -1.092063),
}

# (fisher p, yates chi2, chi2 p, E, Q, EBGM, q2.5, q97.5) under the default prior.
EXPECTED_2 = {
    (20, 80, 100, 9800): (1.814185e-19, 285.317752, 5.209594e-64, 1.2, 1.0, 15.155472, 9.5174, 23.0114),
    (3, 97, 30, 870): (1.0, 0.0, 1.0, 3.3, 0.151913, 0.642273, 0.2205, 1.5994),
    (10, 90, 100, 900): (1.0, 0.0, 1.0, 10.0, 0.165546, 0.843243, 0.4482, 1.4846),
    (5, 45, 0, 950): (2.568103e-07, 76.434806, 2.276042e-18, 0.25, 0.999126, 13.428197, 4.9151, 30.0826),
    (3, 1, 1, 3): (0.4857143, 0.5, 0.4795001, 2.0, 0.238964, 0.855565, 0.2794, 2.6438),
}


def close(a, b, rel=1e-5, abs_tol=1e-6):
    if b is None:
        return a is None
    return a is not None and math.isclose(a, b, rel_tol=rel, abs_tol=abs_tol)


@pytest.fixture(scope="module")
def scored(spark):
    df = spark.createDataFrame([(f"t{i}", *c) for i, c in enumerate(CELLS)],
                               "pt string, a long, b long, c long, d long")
    out = signals.with_chi_squared(signals.score(df))
    hal = signals.with_haldane(df).select("pt", "ror").withColumnRenamed("ror", "h_ror")
    rows = out.join(hal, "pt").collect()
    return {(r.a, r.b, r.c, r.d): r for r in rows}


def test_closed_form_measures(scored):
    for cells, exp in EXPECTED.items():
        r = scored[cells]
        got = (r.ror, r.ci_low_ror, r.ci_high_ror, r.prr, r.ci_lower_prr, r.ci_upper_prr, r.h_ror,
               r.ic, r.ic_025)
        for g, e in zip(got, exp):
            assert close(g, e), (cells, got, exp)


def test_tests_and_shrinkage(scored):
    for cells, (p, chi2, pchi, e, q, eb, lo, hi) in EXPECTED_2.items():
        r = scored[cells]
        assert math.isclose(r.p_val_fisher, p, rel_tol=1e-6), cells
        assert close(r.chi2, chi2) and math.isclose(r.p_chi2, pchi, rel_tol=1e-6)
        assert close(r.e, e) and close(r.q, q) and close(r.ebgm, eb)
        assert abs(r.ci_low - lo) < 0.005 and abs(r.ci_high - hi) < 0.005
        assert r.ci_low < r.ebgm < r.ci_high


def test_bh_example(spark):
    df = spark.createDataFrame([("a", 0.01), ("b", 0.04), ("c", 0.03), ("d", 0.005), ("e", None)],
                               "pt string, p_val_fisher double")
    got = {r.pt: r.p_adj_bh for r in signals.bh_adjust(df).collect()}
    assert got == pytest.approx({"a": 0.02, "b": 0.04, "c": 0.04, "d": 0.02, "e": None}) or (
        got["e"] is None and all(math.isclose(got[k], v) for k, v in
                                 {"a": 0.02, "b": 0.04, "c": 0.04, "d": 0.02}.items()))


def brute_fisher(a, b, c, d):
    r1, c1, n = a + b, a + c, a + b + c + d
    lo, hi = max(0, c1 - (n - r1)), min(r1, c1)

    def p(x):
        return math.comb(r1, x) * math.comb(n - r1, c1 - x) / math.comb(n, c1)
    po = p(a)
    return min(1.0, sum(p(x) for x in range(lo, hi + 1) if p(x) <= po * (1 + 1e-7)))


@settings(max_examples=60, deadline=None)
@given(st.integers(0, 40), st.integers(0, 40), st.integers(0, 40), st.integers(0, 400))
def test_fisher_matches_exact_integers(a, b, c, d):
    assert math.isclose(fisher_exact_two_sided(a, b, c, d), brute_fisher(a, b, c, d),
                        rel_tol=1e-6, abs_tol=1e-300)


def test_fisher_large_cells_finishes():
    p = fisher_exact_two_sided(3_000_000, 97_000, 3_000, 870_000)
    assert 0.0 <= p <= 1.0
    assert fisher_exact_two_sided(1000, 100000, 9000, 900000) == pytest.approx(
        fisher_exact_two_sided(1000, 100000, 9000, 900000))


def test_special_functions():
    xs = np.array([1e-6, 0.3, 1.0, 2.5, 17.0, 1e5])
    assert np.allclose(lgamma(xs), [math.lgamma(x) for x in xs], rtol=1e-12, atol=1e-12)
    assert digamma(np.array([1.0]))[0] == pytest.approx(-0.5772156649015329, rel=1e-12)
    # Exponential CDF is the shape-1 gamma CDF.
    assert gamma_cdf(np.array([2.0]), 1.0, 0.5)[0] == pytest.approx(1 - math.exp(-1.0))
    big = gamma_cdf(np.array([10000.0]), 10000.0, 1.0)[0]
    assert 0.49 < big < 0.51
