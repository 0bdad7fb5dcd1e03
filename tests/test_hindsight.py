"""Past figures and forecasts against a recomputation from only what was known then."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from loanlens import jobs
from loanlens.operators.history import stage_history
from loanlens.plans import provision, reported
from loanlens.sources.tables import LoanTables

from . import books
from .conftest import data_dir


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("month,months_after", [("2022-03", 1), ("2022-03", 2), ("2023-11", 1), ("2023-11", 4), ("2024-12", 3)])
def test_figures_equal_those_of_the_history_known_then(spark, folder, month, months_after):
    tables = LoanTables(spark, data_dir(folder))
    year, number = divmod(int(month[:4]) * 12 + int(month[5:]) - 1 + months_after + 1, 12)
    known = tables.loan_months.filter(F.col("loaded_at") < F.lit(dt.datetime(year, number + 1, 1)).cast("timestamp_ntz"))
    then = stage_history(known, tables.products).accepted.filter(F.col("year_month") == month).select("dpd", "loan_amount").collect()
    got = jobs.delinquency_as_reported(spark, data_dir(folder)).filter((F.col("year_month") == month) & (F.col("months_after") == months_after)).collect()
    late = [r for r in then if r.dpd > 0]
    assert [(r.loan_months, r.delinquent) for r in got] == ([(len(then), len(late))] if then else [])
    if then:
        total, at_risk = (sum(r.loan_amount or 0 for r in rows) for rows in (then, late))
        assert got[0].delinquency_rate_pct == pytest.approx(100 * len(late) / len(then), abs=0.0051)
        assert got[0].par_pct == pytest.approx(100 * at_risk / total, abs=0.0051)


def test_last_figures_are_those_of_the_whole_history(spark):
    rows = jobs.delinquency_as_reported(spark, data_dir("odd")).collect()
    last = {r.year_month: (r.loan_months, r.delinquent) for r in rows}  # ordered by months_after
    whole = jobs.publish_loan_history(spark, data_dir("odd")).groupBy("year_month").agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("dpd") > 0).alias("late"))
    assert last == {r.year_month: (r.n, r.late) for r in whole.collect()}


def test_backtest_equals_a_replay_loan_by_loan(spark):
    history = jobs.publish_loan_history(spark, data_dir("sf0.001"))
    rows = [r for r in history.select("loan_id", "year_month", "dpd", "loan_status", "loan_amount").collect()]
    number = lambda label: int(label[:4]) * 12 + int(label[5:])
    loans: dict[str, list] = {}
    for r in rows:
        loans.setdefault(r.loan_id, []).append(r)
    want: dict[tuple, list] = {}
    for r in rows:
        months = {number(o.year_month) - number(r.year_month): o.dpd for o in loans[r.loan_id]}
        if r.loan_status == "Active" and 0 <= r.dpd <= 90 and max(months) >= 12:
            bucket = ["Current", "SMA-0", "SMA-1", "SMA-2"][-(-r.dpd // 30)]
            entry = want.setdefault((r.year_month, bucket), [0, 0.0, 0])
            entry[0] += 1
            entry[1] += r.loan_amount or 0
            entry[2] += any(dpd > 90 for after, dpd in months.items() if 1 <= after <= 12)
    got = provision.backtest(spark, history).collect()
    assert {(r.origin_month, r.dpd_bucket): (r.loans, pytest.approx(r.exposure), r.actual_npa_loans) for r in got} == {k: tuple(v) for k, v in want.items()}
    for month in ("2022-06", "2023-03"):  # forecasts know nothing of later months
        chances = dict(zip(("Current", "SMA-0", "SMA-1", "SMA-2"), provision.npa_probabilities(history.filter(F.col("year_month") <= month), 12)))
        for r in got:
            if r.origin_month == month:
                assert r.expected_npa_loans == pytest.approx(chances[r.dpd_bucket] * r.loans)
                assert r.expected_loss == pytest.approx(0.6 * chances[r.dpd_bucket] * r.exposure)


def test_without_rows(spark):
    assert provision.backtest(spark, books.history(spark).limit(0)).collect() == []
    assert reported.delinquency_as_reported(LoanTables(spark, data_dir("sf0.001")).loan_months.limit(0)).collect() == []
