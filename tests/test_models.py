"""Tests that models outperform their baselines on the holdout period without data leakage."""

import random
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from tests.support import (
    line,
    format_invoice_date,
    create_raw_df,
    run_sql,
    collect_tuples,
    write_tables,
)
from tillroll.models.cancellation_risk import cancellation_risk
from tillroll.models.customer_outlook import (
    customer_value_forecast,
    repeat_purchase_model,
)
from tillroll.models.demand import demand_forecast
from tillroll.models.recommendations import product_recommendations
from tillroll.operators.cleaning import clean_sales
from tillroll.plans.inputs import Inputs
from tillroll.plans.models import queries
from tillroll.plans.statements import load_statement

BACKTESTS = {
    "repeat_purchase_model": (["customer_id"], "probability"),
    "customer_value_forecast": (["customer_id"], "predicted_revenue"),
    "product_recommendations": (["customer_id", "stock_code"], "score"),
    "demand_forecast": (["stock_code", "week_start"], "predicted_units"),
    "cancellation_risk": (["customer_id", "invoice_no"], "probability"),
}
DAY = pd.Timedelta(days=1)


def table(input_dir, name):
    return run_sql(input_dir, load_statement(name)).to_pandas()


def area_under_roc(scores, labels):
    positive = np.asarray(scores)[labels][:, None]
    negative = np.asarray(scores)[~labels]
    return (positive > negative).mean() + (positive == negative).mean() / 2


@pytest.fixture(scope="module")
def sales(medium_tables):
    return table(medium_tables, "sales_in_cents")


@pytest.fixture(scope="module")
def backtest(spark, medium_tables, tmp_path_factory):
    """Train all models concurrently and return a function that gets predictions and metrics by model name."""
    output_dir = tmp_path_factory.mktemp("models")

    def train(name):
        predictions = (
            getattr(queries, name)(spark, medium_tables, str(output_dir))
            .toArrow()
            .to_pandas()
        )
        return (
            predictions,
            pd.read_parquet(output_dir / f"{name}_quality")
            .set_index(["metric", "method"])
            .value,
        )

    with ThreadPoolExecutor() as pool:
        futures = {name: pool.submit(train, name) for name in BACKTESTS}
    return lambda name: futures[name].result()


def test_repeat_purchase_model_beats_recency_baseline(backtest, sales):
    predictions, metrics = backtest("repeat_purchase_model")
    train_mask = sales.invoice_date <= sales.invoice_date.max() - 90 * DAY
    last_purchase = sales[train_mask].groupby("account").invoice_date.max()
    assert sorted(predictions.customer_id) == sorted(last_purchase.index)
    assert predictions.bought_again.equals(
        predictions.customer_id.isin(sales[~train_mask].account)
    )
    assert predictions.probability.between(0, 1).all()
    model_auc = area_under_roc(predictions.probability, predictions.bought_again)
    baseline_auc = area_under_roc(
        last_purchase[predictions.customer_id], predictions.bought_again
    )
    assert model_auc > baseline_auc
    assert metrics["area_under_roc"].to_dict() == pytest.approx(
        {"model": model_auc, "latest_purchase": baseline_auc}
    )


def test_customer_value_forecast_beats_historical_spend_baselines(backtest, sales):
    predictions, metrics = backtest("customer_value_forecast")
    age_days = (sales.invoice_date.max() - sales.invoice_date) / DAY

    def get_spend(mask):
        return (
            sales[mask]
            .groupby("account")
            .cents.sum()
            .reindex(predictions.customer_id, fill_value=0)
            .to_numpy()
            / 100
        )

    predicted = predictions.predicted_revenue
    actual = predictions.actual_revenue
    assert (actual == get_spend(age_days < 90)).all() and (predicted >= 0).all()
    mae = (predicted - actual).abs().mean()
    assert mae < (get_spend((age_days >= 90) & (age_days < 180)) - actual).abs().mean()
    correlation = predicted.rank().corr(actual.rank())
    assert correlation > pd.Series(get_spend(age_days >= 90)).rank().corr(actual.rank())
    assert 0.7 < predicted.sum() / actual.sum() < 1.4
    assert metrics["mean_absolute_error", "model"] == pytest.approx(mae)
    assert metrics["rank_correlation", "model"] == pytest.approx(correlation)


@pytest.mark.background
def test_high_volume_customer_is_forecast_from_own_history(spark, tmp_path):
    rng = random.Random(3)
    lines = [
        line(
            invoice_no=hour,
            customer_id="giant",
            invoice_date=format_invoice_date(hour / 24),
        )
        for hour in range(700 * 24)
    ]
    lines += [
        line(
            customer_id=rng.randrange(300),
            quantity=rng.randint(1, 9),
            invoice_date=format_invoice_date(rng.uniform(0, 699)),
        )
        for _ in range(2000)
    ]
    prediction = (
        queries.customer_value_forecast(spark, write_tables(tmp_path, lines))
        .where("customer_id = 'giant'")
        .first()
    )
    assert prediction.predicted_revenue == pytest.approx(
        prediction.actual_revenue, rel=0.1
    )


def test_recommendations_exclude_past_purchases_and_beat_popularity_baseline(
    backtest, sales, medium_tables
):
    predictions, metrics = backtest("product_recommendations")
    purchases = table(medium_tables, "merchandise_sales").dropna(subset="account")
    train_mask = purchases.invoice_date <= sales.invoice_date.max() - 90 * DAY
    train_items, holdout_items = (
        purchases[mask].groupby("account").stock_code.agg(set)
        for mask in (train_mask, ~train_mask)
    )
    buyer_counts = (
        purchases[train_mask].groupby("stock_code").account.nunique().to_dict()
    )
    popular_items = sorted(buyer_counts, key=lambda code: (-buyer_counts[code], code))
    assert set(predictions.customer_id) == set(train_items.index) and set(
        predictions.stock_code
    ) <= set(popular_items)
    hits = []
    for customer_id, recommendations in predictions.sort_values("position").groupby(
        "customer_id"
    ):
        assert (
            list(recommendations.position) == list(range(1, 11))
            and recommendations.score.is_monotonic_decreasing
        )
        assert len(set(recommendations.stock_code) - train_items[customer_id]) == 10
        if (
            new_items := holdout_items.get(customer_id, set())
            - train_items[customer_id]
        ):
            baseline_items = [
                code for code in popular_items if code not in train_items[customer_id]
            ][:10]
            hits.append(
                (
                    bool(new_items & set(recommendations.stock_code)),
                    bool(new_items & set(baseline_items)),
                )
            )
    model_hit_rate, baseline_hit_rate = np.mean(hits, axis=0)
    assert model_hit_rate > baseline_hit_rate
    assert metrics["hit_rate"].to_dict() == pytest.approx(
        {"model": model_hit_rate, "most_popular": baseline_hit_rate}
    )


def test_demand_forecast_beats_last_week_baseline(backtest, sales, medium_tables):
    predictions, metrics = backtest("demand_forecast")
    lines = table(medium_tables, "merchandise_sales")
    weekly_units = (
        lines.groupby(
            ["stock_code", lines.invoice_date.dt.to_period("W").dt.start_time]
        )
        .quantity.sum()
        .to_dict()
    )
    cutoff = sales.invoice_date.max().to_period("W").start_time - 28 * DAY
    codes = {code for code, week in weekly_units if week < cutoff}
    keys = list(zip(predictions.stock_code, pd.to_datetime(predictions.week_start)))
    assert sorted(keys) == sorted(
        (code, cutoff + 7 * lead * DAY) for code in codes for lead in range(4)
    )
    assert np.allclose(
        predictions.actual_units, [weekly_units.get(key, 0) for key in keys]
    )
    baseline_mae = (
        (
            predictions.actual_units
            - [weekly_units.get((code, cutoff - 7 * DAY), 0) for code, _ in keys]
        )
        .abs()
        .mean()
    )
    model_mae = (predictions.actual_units - predictions.predicted_units).abs().mean()
    assert model_mae < baseline_mae and (predictions.predicted_units >= 0).all()
    assert (
        0.8 < predictions.predicted_units.sum() / predictions.actual_units.sum() < 1.25
    )
    assert metrics["mean_absolute_error"].to_dict() == pytest.approx(
        {"model": model_mae, "last_week": baseline_mae}
    )


def test_cancellation_risk_beats_order_size_baseline(backtest, sales, medium_tables):
    predictions, metrics = backtest("cancellation_risk")
    order_keys = ["account", "invoice_no"]
    lines = sales.dropna(subset=order_keys).assign(
        ordered=lambda df: df.groupby(order_keys).invoice_date.transform("min")
    )
    lines = lines[
        (sales.invoice_date.max() - lines.ordered).between(
            30 * DAY, 120 * DAY, inclusive="left"
        )
    ]
    cancellations = table(medium_tables, "cancelled_lines").dropna(subset="stock_code")
    joined = lines.merge(
        cancellations, on=["customer_id", "stock_code"], suffixes=("", "_undone")
    )
    cancelled_sales = joined[
        (joined.invoice_date_undone - joined.ordered).between(0 * DAY, 30 * DAY)
    ]
    predictions = predictions.set_index(["customer_id", "invoice_no"]).sort_index()
    order_sizes = lines.groupby(order_keys).size()
    assert list(predictions.index) == list(order_sizes.index)
    assert set(predictions.index[predictions.was_cancelled]) == set(
        zip(cancelled_sales.account, cancelled_sales.invoice_no)
    )
    model_auc, baseline_auc = (
        area_under_roc(scores, predictions.was_cancelled)
        for scores in (predictions.probability, order_sizes)
    )
    assert model_auc > baseline_auc and predictions.probability.between(0, 1).all()
    assert metrics["area_under_roc"].to_dict() == pytest.approx(
        {"model": model_auc, "number_of_lines": baseline_auc}
    )


@pytest.mark.background
@pytest.mark.parametrize("days", [148, 175, 270, 365])
def test_customer_models_beat_baselines_on_short_history(
    spark, large_tables, tmp_path, days
):
    date_filter = f"invoice_date > (SELECT max(invoice_date) FROM ({load_statement('clean_sales')})) - INTERVAL {days} DAY"
    for name in ("clean_sales", "cancelled_lines"):
        pq.write_table(
            run_sql(large_tables, f"FROM ({load_statement(name)}) WHERE {date_filter}"),
            tmp_path / name,
        )
    sales_df, cancelled_df = (
        spark.read.parquet(str(tmp_path / name))
        for name in ("clean_sales", "cancelled_lines")
    )
    backtests = (
        repeat_purchase_model(sales_df),
        customer_value_forecast(sales_df),
        cancellation_risk(sales_df, cancelled_df),
    )
    repeat_metrics, value_metrics, risk_metrics = (
        {row[:2]: row[2] for row in collect_tuples(backtest.quality)}
        for backtest in backtests
    )
    assert (
        repeat_metrics["area_under_roc", "model"]
        > repeat_metrics["area_under_roc", "latest_purchase"]
    )
    assert (
        risk_metrics["area_under_roc", "model"]
        > risk_metrics["area_under_roc", "number_of_lines"]
    )
    assert (
        value_metrics["mean_absolute_error", "model"]
        < value_metrics["mean_absolute_error", "last_horizon"]
    )
    assert (
        value_metrics["rank_correlation", "model"]
        > value_metrics["rank_correlation", "spend_to_date"]
    )
    assert 0.5 < value_metrics["share_of_actual_total", "model"] < 2


@pytest.mark.background
def test_demand_forecast_tracks_bulk_product_and_ignores_data_entry_outlier(
    spark, small_tables
):
    inputs = Inputs(spark, small_tables)
    weekly_dates = [format_invoice_date(435 - 7 * week) for week in range(104)]
    lines = [
        line(stock_code="BULK", quantity=5000, invoice_date=date)
        for date in weekly_dates
    ]
    lines += [
        line(stock_code="TYPO", quantity=4, invoice_date=date) for date in weekly_dates
    ]
    lines.append(
        line(
            stock_code="TYPO", quantity=5_012_345_678_900, invoice_date=weekly_dates[8]
        )
    )
    forecast = demand_forecast(
        inputs.sales.union(clean_sales(create_raw_df(spark, lines))),
        inputs.charge_codes,
    )
    avg_units = dict(
        collect_tuples(
            forecast.predictions.groupBy("stock_code").avg("predicted_units")
        )
    )
    assert (avg_units["BULK"], avg_units["TYPO"]) == pytest.approx((5000, 4), rel=0.25)


def test_low_support_product_is_recommended_to_similar_customers(spark, charge_codes):
    rng = random.Random(2)
    lines = [
        line(invoice_no=n, customer_id=n % 500, stock_code=f"COMMON{rng.randrange(15)}")
        for n in range(5000)
    ]
    niche_codes = ("ROD", "REEL", "NET", "BAIT")
    lines += [
        line(customer_id=f"angler{n}", stock_code=code)
        for n in range(4)
        for code in niche_codes
    ]
    recommendations_df = product_recommendations(
        clean_sales(create_raw_df(spark, lines[:-1])), charge_codes, test_days=0
    ).predictions
    assert collect_tuples(
        recommendations_df.where("customer_id = 'angler3' AND position = 1"),
        "stock_code",
    ) == [("BAIT",)]


def test_holdout_data_does_not_leak_into_predictions(spark, small_tables, tmp_path):
    raw_rows = pq.read_table(f"{small_tables}/sales_raw.parquet").to_pylist()
    max_date = table(small_tables, "sales_in_cents").invoice_date.max()
    rng = random.Random(6)

    def write_augmented_tables(name, days):
        extra_rows = [
            row
            | {
                "invoice_no": f"{row['invoice_no']}x",
                "invoice_date": f"{max_date - days_ago * DAY:%d/%m/%Y %H:%M}",
            }
            for row in rng.sample(raw_rows, 1500)
            for days_ago in [rng.uniform(0, days)]
        ]
        return write_tables(tmp_path / name, raw_rows + extra_rows)

    def get_predictions(name, input_dir):
        keys, column = BACKTESTS[name]
        return (
            getattr(queries, name)(spark, input_dir)
            .toArrow()
            .to_pandas()
            .set_index(keys)[column]
            .sort_index()
        )

    original_dir = write_tables(tmp_path / "original", raw_rows)
    holdout_days = dict.fromkeys(BACKTESTS, 89.9) | {
        "demand_forecast": 27.9,
        "cancellation_risk": 29.9,
    }
    with ThreadPoolExecutor(5) as pool:
        future_pairs = [
            [
                pool.submit(get_predictions, name, input_dir)
                for input_dir in (original_dir, write_augmented_tables(name, days))
            ]
            for name, days in holdout_days.items()
        ]
    for before, after in future_pairs:
        pd.testing.assert_series_equal(before.result(), after.result(), rtol=1e-6)


@pytest.mark.background
def test_forecast_from_cutoff_matches_backtest(spark, small_tables):
    inputs = Inputs(spark, small_tables)
    cutoff = table(small_tables, "sales_in_cents").invoice_date.max() - 90 * DAY
    cutoff_row_df = create_raw_df(
        spark, [line(invoice_date=f"{cutoff:%d/%m/%Y %H:%M}", customer_id=None)]
    )
    train_df = inputs.sales.where(f"invoice_date <= TIMESTAMP_NTZ '{cutoff}'").union(
        clean_sales(cutoff_row_df)
    )
    backtest_predictions, forecast_predictions = (
        dict(
            collect_tuples(
                customer_value_forecast(df, days).predictions,
                "customer_id",
                "predicted_revenue",
            )
        )
        for df, days in ((inputs.sales, 90), (train_df, 0))
    )
    assert forecast_predictions == pytest.approx(backtest_predictions, rel=1e-5)


@pytest.mark.background
def test_rfm_clusters_converge_with_lower_inertia_than_segments(spark, medium_tables):
    segments = table(medium_tables, "customer_segments")
    assignments = (
        queries.rfm_clusters(spark, medium_tables).toArrow().to_pandas().merge(segments)
    )
    assert len(assignments) == len(segments)
    log_features = np.log1p(assignments[["recency", "frequency", "monetary"]])
    scaled_features = (log_features - log_features.mean()) / log_features.std(ddof=0)

    def compute_inertia(labels):
        return (
            ((scaled_features - scaled_features.groupby(labels).transform("mean")) ** 2)
            .to_numpy()
            .sum()
        )

    centroids = scaled_features.groupby(assignments.cluster).mean()
    nearest_cluster = (
        (scaled_features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2).argmin(axis=1) + 1
    assert list(centroids.index) == [1, 2, 3, 4, 5]
    assert (nearest_cluster == assignments.cluster).mean() >= 0.98
    assert compute_inertia(assignments.cluster) < compute_inertia(assignments.segment)
    assert assignments.groupby("cluster").monetary.mean().is_monotonic_decreasing


@pytest.mark.background
def test_unusual_invoices_ranks_injected_anomalies_first(spark, tmp_path):
    rng = random.Random(9)
    lines = [
        line(
            invoice_no=invoice_no,
            customer_id=invoice_no % 10,
            stock_code=code,
            quantity=rng.randint(2, 6),
            unit_price=round((code + 1) * rng.uniform(0.9, 1.1), 2),
            invoice_date=format_invoice_date(invoice_no),
        )
        for invoice_no in range(300)
        for code in rng.sample(range(12), rng.randint(3, 5))
    ]
    lines.append(
        line(invoice_no=17, customer_id=7, stock_code=9, unit_price="0.10", quantity=3)
    )
    lines.append(
        line(invoice_no=42, customer_id=2, stock_code=0, unit_price="1", quantity=400)
    )
    ranked_invoices = (
        queries.unusual_invoices(spark, write_tables(tmp_path, lines))
        .toArrow()
        .to_pandas()
        .sort_values("position")
    )
    assert (
        list(ranked_invoices.position) == list(range(1, 301))
        and ranked_invoices.score.is_monotonic_decreasing
    )
    assert list(ranked_invoices.invoice_no[:2]) == ["17", "42"]
    assert (
        "price" in ranked_invoices.main_reason.iloc[0]
        and "quantity" in ranked_invoices.main_reason.iloc[1]
    )
