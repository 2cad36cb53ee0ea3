"""Accuracy tests for approximate aggregates and the transaction failure model."""

from bisect import bisect_left, bisect_right

import pytest

from ledgerloom.analytics import activity, failure_model
from ledgerloom.catalog import JOBS
from ledgerloom.functions.sql import project
from tests.comparison import Tables, expected_rows, collect_rows
from tests.made_up import write_archive


@pytest.fixture
def busy_feed(spark):
    """Three days of transactions. Each day, recipient ``n`` has the same ``4 ** n`` senders and prices are distinct."""
    return project(
        spark.range(400_000),
        seq="id",
        chain="'c'",
        hash="string(id)",
        to_address="string(id % 8)",
        from_address="string(id DIV 8 % bigint(pow(4, id % 8)))",
        block_time="timestamp_seconds(id DIV 140000 * 86400)",
        gas_price="(id * 7919) % 140000",
        receipt_effective_gas_price="bigint(NULL)",
    )


def test_senders_are_deduplicated_across_days(busy_feed):
    for row in activity.estimate_distinct_senders(
        activity.build_daily_sender_sketches(busy_feed)
    ).collect():
        assert (row.active_days, row.senders) == (
            3,
            pytest.approx(4 ** int(row.recipient), rel=0.05),
        )


def test_sender_estimates_are_within_tolerance_on_sample_archive(spark, sample_archive):
    estimated, exact = (
        {(row["chain"], row["recipient"]): row["senders"] for row in rows}
        for rows in (
            collect_rows(JOBS["active_senders_approx"](spark, sample_archive)),
            expected_rows(sample_archive, "active_senders_approx"),
        )
    )
    assert estimated == pytest.approx(exact, rel=0.05, abs=1)


def test_percentile_rank_error_is_within_one_percent(busy_feed):
    full_days = (
        activity.estimate_gas_price_quantiles(busy_feed)
        .where("transactions = 140000")
        .collect()
    )
    expected = pytest.approx((70_000, 126_000, 138_600), abs=1400)
    assert [(day.p50, day.p90, day.p99) for day in full_days] == [expected, expected]


def test_percentiles_are_observed_prices_even_beyond_double_precision(
    spark, odd_archive
):
    days = expected_rows(odd_archive, "gas_price_quantiles_approx")
    prices_by_chain_date = {
        (day["chain"], day["block_date"]): day["prices"] for day in days
    }
    for day in collect_rows(JOBS["gas_price_quantiles_approx"](spark, odd_archive)):
        prices = prices_by_chain_date[day["chain"], day["block_date"]]
        for percentile in (50, 90, 99):
            ranks = [
                rank
                for rank, price in enumerate(prices, 1)
                if price == day[f"p{percentile}"]
            ]
            assert (
                min(abs(rank - percentile * len(prices) / 100) for rank in ranks)
                <= len(prices) / 100 + 1
            )


def test_failure_model_auc_and_calibration_on_holdout_blocks(spark, samples, folder):
    scored = JOBS["tx_failure_model"](spark, f"{samples}/sf0.1", folder).collect()
    failures, successes = (
        sorted(row.score for row in scored if row.failed == failed)
        for failed in (True, False)
    )
    u_statistic = (
        sum(
            bisect_left(successes, score) + bisect_right(successes, score)
            for score in failures
        )
        / 2
    )
    auc = u_statistic / len(failures) / len(successes)
    assert auc >= 0.78
    assert sum(failures + successes) / len(scored) == pytest.approx(
        len(failures) / len(scored), abs=0.03
    )
    assert spark.read.parquet(
        f"{folder}/quality"
    ).first().area_under_roc == pytest.approx(auc, abs=0.005)


def test_holdout_labels_do_not_leak_into_scores(spark, odd_archive, tmp_path):
    flipped_txs = [
        (
            tx | {"receipt_status": {0: 1, 1: 0}.get(tx["receipt_status"])}
            if tx["block_number"] % 5 == 0
            else tx
        )
        for tx in Tables(odd_archive)["tx_feed"]
    ]
    before, after = (
        {
            (row.chain, row.hash): row.score
            for row in JOBS["tx_failure_model"](spark, archive).collect()
        }
        for archive in (odd_archive, write_archive(tmp_path, tx_feed=flipped_txs))
    )
    assert after == pytest.approx(before)


def test_model_trained_without_failures_returns_valid_probabilities(spark):
    model = failure_model.train(
        project(spark.range(50), traits="array('seen')", failed="false")
    )
    scores_df = failure_model.score(
        model,
        spark.createDataFrame([(["seen"],), (["unseen"],)], "traits array<string>"),
    )
    seen_score, unseen_score = (row.score for row in scores_df.collect())
    assert 0 < seen_score <= unseen_score < 1
