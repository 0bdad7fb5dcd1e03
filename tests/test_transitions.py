"""Bucket movements on a four-loan history with a gap and every movement type."""

from __future__ import annotations

from loanlens.plans import rollrates

from . import books


def test_movements(spark):
    got = sorted((r.loan_id, r.year_month, r.movement_type) for r in rollrates.roll_rate_movements(books.history(spark)).collect())
    assert got == [
        ("LN-A", "2022-02", "Rolled"), ("LN-A", "2022-03", "Rolled"), ("LN-A", "2022-04", "Rolled"),
        ("LN-A", "2022-05", "New NPA"), ("LN-A", "2022-06", "Stable"),
        ("LN-B", "2022-02", "Cured"), ("LN-B", "2022-04", "Cured"),
        ("LN-C", "2022-02", "Stable"), ("LN-C", "2022-03", "New NPA"), ("LN-C", "2022-04", "Cured"),
    ]


def test_matrix_cells_and_shares(spark):
    got = {(r.from_bucket, r.to_bucket): (r.loan_count, r.transition_pct) for r in rollrates.roll_rate_matrix(books.history(spark)).collect()}
    assert got == {
        ("Current", "Current"): (1, 33.3), ("Current", "SMA-0"): (1, 33.3), ("Current", "NPA"): (1, 33.3),
        ("SMA-0", "Current"): (1, 50.0), ("SMA-0", "SMA-1"): (1, 50.0),
        ("SMA-1", "SMA-2"): (1, 100.0),
        ("SMA-2", "SMA-0"): (1, 50.0), ("SMA-2", "NPA"): (1, 50.0),
        ("NPA", "SMA-0"): (1, 50.0), ("NPA", "NPA"): (1, 50.0),
    }


def test_transitions_are_history_rows_less_loans(spark):
    h = books.history(spark)
    assert rollrates.roll_rate_movements(h).count() == h.count() - h.select("loan_id").distinct().count()


def test_first_npa_month(spark):
    got = sorted(tuple(r) for r in rollrates.first_npa_month(books.history(spark)).collect())
    assert got == [("LN-A", "2022-05", 4, 105), ("LN-C", "2022-03", 2, 95)]


def test_projection_matches_matrix_power(spark):
    import numpy as np

    h = books.history(spark)
    book = h.filter("year_month = '2022-01'")
    proj = rollrates.bucket_mix_projection(spark, h, book, steps=3).collect()
    cells = {(r.from_bucket, r.to_bucket): r.loan_count for r in rollrates.roll_rate_matrix(h).collect()}
    order = ["Current", "SMA-0", "SMA-1", "SMA-2", "NPA"]
    m = np.array([[cells.get((a, b), 0) for b in order] for a in order], dtype=float)
    m = m / m.sum(axis=1, keepdims=True)
    # January: A and C Current, B SMA-2 (70), D SMA-0 (30)
    v = np.array([2 / 4, 1 / 4, 0, 1 / 4, 0])
    for step in (1, 2, 3):
        v = v @ m
        got = [r.share for r in proj if r.step == step]
        assert np.allclose(got, v, atol=1e-12)
        assert abs(sum(got) - 1) < 1e-12


def test_steady_state_is_fixed_point(spark):
    import numpy as np

    h = books.history(spark)
    state = {r.dpd_bucket: r.share for r in rollrates.roll_rate_steady_state(spark, h, h.filter("year_month = '2022-01'")).collect()}
    cells = {(r.from_bucket, r.to_bucket): r.loan_count for r in rollrates.roll_rate_matrix(h).collect()}
    order = ["Current", "SMA-0", "SMA-1", "SMA-2", "NPA"]
    m = np.array([[cells.get((a, b), 0) for b in order] for a in order], dtype=float)
    m = m / m.sum(axis=1, keepdims=True)
    v = np.array([state[b] for b in order])
    assert abs(v.sum() - 1) < 1e-9 and np.allclose(v @ m, v, atol=1e-9)


def test_loan_state_as_of_a_past_month(spark):
    from loanlens.plans import snapshots

    got = sorted(
        (r.loan_id, r.year_month, r.dpd, r.dpd_bucket, r.months_since_update)
        for r in snapshots.loan_state_as_of(books.history(spark), "2022-03").collect()
    )
    assert got == [
        ("LN-A", "2022-03", 45, "SMA-1", 0),
        ("LN-B", "2022-02", 20, "SMA-0", 1),
        ("LN-C", "2022-03", 95, "NPA", 0),
        ("LN-D", "2022-01", 30, "SMA-0", 2),
    ]
