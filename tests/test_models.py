"""Test the models on held-out orders and on synthetic data with known effects."""

import random
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from cubewright import Warehouse, models
from cubewright.models.prediction import (
    TRAINING_CUTOFF,
    ConvergenceError,
    predict_delivery_days,
    with_features,
)
from cubewright.models.store import ModelStore
from cubewright.plain_sql import load_plain_sql
from cubewright.schemas import FACTS
from tests.support import (
    assert_same_rows,
    data_folder,
    make_fact_row,
    create_test_warehouse,
    run_duckdb_query,
    values,
)


@pytest.fixture
def sample():
    return data_folder("sf0.01")


def query_item_outcomes(columns, where, folder):
    return run_duckdb_query(
        f"SELECT {columns} FROM ({load_plain_sql('item_outcomes')}) WHERE {where}",
        folder,
    )


def test_delivery_days_model_beats_median_baseline(spark, sample):
    result = models.delivery_days_model(spark, sample)
    labels = query_item_outcomes("sales_item_key, actual_days", "ordered_later", sample)
    assert_same_rows(result.drop("predicted_days"), labels)
    ((training_median,),) = values(
        query_item_outcomes("median(actual_days)", "delivered_earlier", sample)
    )
    scored = result.toPandas().dropna(subset="actual_days")
    mae = (scored.actual_days - scored.predicted_days).abs().mean()
    assert mae <= 0.85 * (scored.actual_days - training_median).abs().mean()


def test_rejection_risk_meets_auc_and_calibration_thresholds(spark, sample):
    result = models.rejection_risk_model(spark, sample)
    labels = query_item_outcomes("sales_item_key, rejected", "ordered_later", sample)
    assert_same_rows(result.drop("risk"), labels)
    scored = result.toPandas().dropna(subset="rejected")
    rejected_scores, accepted_scores = (
        scored.risk[scored.rejected == label].to_numpy() for label in (1, 0)
    )
    assert np.greater.outer(rejected_scores, accepted_scores).mean() >= 0.68
    assert scored.risk.mean() == pytest.approx(scored.rejected.mean(), abs=0.05)


@pytest.mark.parametrize(
    "model", [models.delivery_days_model, models.rejection_risk_model]
)
def test_post_order_data_does_not_leak_into_predictions(spark, awkward_folder, model):
    warehouse = Warehouse.in_folder(spark, awkward_folder)
    is_holdout = F.col("item_created_at_dt") >= TRAINING_CUTOFF
    outcome_columns = [
        "status",
        *(c for c in warehouse.facts.columns if c.startswith(("last_", "first_"))),
    ]
    masked_columns = {
        name: F.when(is_holdout, None).otherwise(F.col(name))
        for name in outcome_columns
    }
    masked_facts = warehouse.facts.withColumns(masked_columns)
    masked_warehouse = Warehouse(
        lambda name: masked_facts if name == FACTS else warehouse.table(name)
    )

    predictions = [row[2] for row in values(model(spark, warehouse))]
    assert predictions and all(0 <= value < 1e6 for value in predictions)
    assert [row[2] for row in values(model(spark, masked_warehouse))] == pytest.approx(
        predictions, rel=1e-3
    )


@pytest.mark.parametrize("history", [0, 1, 3])
def test_predicts_with_little_or_no_training_data(spark, history):
    delivered = {
        "item_created_at_dt": "2023-01-01",
        "first_del_status_dt": "2023-01-03",
    }
    facts = [make_fact_row(key, **delivered) for key in range(history)]
    warehouse = create_test_warehouse(
        spark, [*facts, make_fact_row(9, item_created_at_dt="2023-05-01")]
    )
    ((_, _, days),) = values(models.delivery_days_model(spark, warehouse))
    ((_, _, risk),) = values(models.rejection_risk_model(spark, warehouse))
    assert days == pytest.approx(2 if history else 10)
    assert 0 <= risk <= 0.5


def test_new_orders_are_scored_by_latest_saved_model(spark, tmp_path):
    for delivery_date in ("2023-01-03", "2023-01-05"):
        training_rows = [
            make_fact_row(
                1, item_created_at_dt="2023-01-01", first_del_status_dt=delivery_date
            )
        ]
        models.delivery_days_model(
            spark, create_test_warehouse(spark, training_rows), output=str(tmp_path)
        )
    warehouse = create_test_warehouse(spark, [make_fact_row(2, seller_key=404)])
    store = ModelStore(spark, f"{tmp_path}/delivery_days_model")
    scored = predict_delivery_days(
        with_features(warehouse.facts, warehouse), store.latest()
    )
    assert values(scored, "predicted_days") == [(pytest.approx(4),)]


def test_run_without_training_data_does_not_reuse_saved_model(spark, tmp_path):
    training_row = make_fact_row(
        1, item_created_at_dt="2023-01-01", first_del_status_dt="2023-01-03"
    )
    warehouse = create_test_warehouse(spark, [training_row | {"sla_max_days": 7}])
    for model, prior in (
        (models.delivery_days_model, 7),
        (models.rejection_risk_model, 0.5),
    ):
        model(spark, warehouse, output=str(tmp_path))
        ((_, _, predicted),) = values(
            model(spark, warehouse, date(2022, 1, 1), str(tmp_path))
        )
        assert predicted == pytest.approx(prior)


def test_unconverged_model_is_not_saved(spark, sample, tmp_path):
    with pytest.raises(ConvergenceError):
        models.rejection_risk_model(spark, sample, output=str(tmp_path), patience=3)
    with pytest.raises(FileNotFoundError):
        ModelStore(spark, f"{tmp_path}/rejection_risk_model").latest()


def test_forecast_beats_recent_average_baseline(spark):
    folder = data_folder("sf0.1")
    result = models.category_demand_forecast(spark, folder)
    assert_same_rows(
        result.drop("forecast_items"),
        run_duckdb_query(load_plain_sql("daily_demand"), folder),
    )
    demand = result.toPandas()
    errors = (
        demand[["forecast_items", "baseline_items"]]
        .sub(demand.actual_items, axis=0)
        .abs()
        .sum()
    )
    assert errors.forecast_items <= 0.9 * errors.baseline_items


def test_forecast_captures_weekly_seasonality_and_ignores_future_data(spark):
    fridays = [
        date(2023, 6, 2) - timedelta(weeks=n) for n in range(1, 9) for _ in range(5)
    ]
    order_dates = [*fridays, *[date(2023, 6, 3)] * 50]
    facts = [
        make_fact_row(key, item_created_at_dt=day, product_key=1)
        for key, day in enumerate(order_dates)
    ]
    warehouse = create_test_warehouse(spark, facts, product=[(1, "Beds")])
    forecast = values(models.category_demand_forecast(spark, warehouse, days=7))
    assert [row[-1] for row in forecast] == pytest.approx([0, 5, 0, 0, 0, 0, 0])


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_seller_segments_converge_with_low_inertia(spark, scale):
    result = models.seller_segments(spark, data_folder(scale))
    expected = run_duckdb_query(load_plain_sql("seller_rates"), data_folder(scale))
    assert_same_rows(result.drop("segment"), expected)
    sellers = result.toPandas()
    rates = sellers[["cancel_rate", "return_rate", "slow_rate"]]
    scaled_rates = (rates - rates.mean()) / rates.std(ddof=0)
    centroids = scaled_rates.groupby(sellers.segment).mean()
    assert list(centroids.index) == [0, 1, 2, 3]
    sq_distances = ((scaled_rates.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assigned_sq_distances = sq_distances[np.arange(len(sellers)), sellers.segment]
    assert assigned_sq_distances.sum() <= 0.6 * (scaled_rates**2).sum().sum()
    assert (assigned_sq_distances <= sq_distances.min(axis=1)).mean() >= 0.95


@pytest.mark.parametrize(
    ("cancellations", "segments"), [([], 0), ([1, 1], 1), ([1, 1, 9], 2)]
)
def test_equal_rates_share_segment_with_few_sellers(spark, cancellations, segments):
    day = "2023-01-01"
    facts = [
        make_fact_row(
            100 * seller + n,
            seller_key=seller,
            last_can_status_dt=day if n < cancel_count else None,
        )
        for seller, cancel_count in enumerate(cancellations)
        for n in range(20)
    ]
    actual = values(
        models.seller_segments(spark, create_test_warehouse(spark, facts)), "segment"
    )
    assert (len(actual), len(set(actual))) == (len(cancellations), segments)


def test_only_injected_anomalies_are_flagged(spark):
    rng, facts = random.Random(2), []
    sundays = [date(2023, 1, 1) + timedelta(weeks=n) for n in range(16)]
    for seller in (1, 2):
        for week, sunday in enumerate(sundays):
            is_slow_week = (seller, week) == (1, 5)
            has_cancel_spike = (seller, week) == (2, 9)
            for _ in range(40):
                confirmation_days = rng.choice([0, 1, 2]) + 2 * is_slow_week
                is_canceled = rng.random() < (0.6 if has_cancel_spike else 0.1)
                item = {
                    "seller_key": seller,
                    "item_created_at_dt": sunday,
                    "last_confirm_status_dt": sunday
                    + timedelta(days=confirmation_days),
                    (
                        "last_can_status_dt" if is_canceled else "first_del_status_dt"
                    ): sunday,
                }
                facts.append(make_fact_row(len(facts), **item))
    placeholder = {
        "item_created_at_dt": "1970-01-01",
        "last_confirm_status_dt": sundays[2],
    }
    facts.append(make_fact_row(-1, seller_key=2, **placeholder))
    weekly_df = models.fulfilment_anomaly_detection(
        spark, create_test_warehouse(spark, facts)
    )
    # Both sellers deliver to the unknown region, so it is also flagged for both weeks.
    assert values(
        weekly_df.where("is_anomaly"), "seller_key", "measure_name", "week_start"
    ) == [
        (None, "cancel_rate", sundays[9]),
        (None, "confirmation_days", sundays[5]),
        (1, "confirmation_days", sundays[5]),
        (2, "cancel_rate", sundays[9]),
    ]


def test_every_week_is_scored_for_low_volume_and_unknown_sellers(spark):
    def make_items(seller, week, confirmation_days):
        week_start = date(2023, 1, 1) + timedelta(weeks=week)
        creation_dates = [week_start - timedelta(days=n) for n in confirmation_days]
        return [
            {
                "seller_key": seller,
                "item_created_at_dt": day,
                "last_confirm_status_dt": week_start,
            }
            for day in creation_dates
        ]

    rows = [item for week in range(10) for item in make_items(1, week, [0, 3] * 20)]
    rows += (
        make_items(2, 0, [0])
        + make_items(2, 1, [3])
        + make_items(2, 2, [20, 30])
        + make_items(2, 3, [0, 3])
    )
    rows += make_items(None, 0, [3]) + make_items(3, 0, [900])
    warehouse = create_test_warehouse(
        spark, [make_fact_row(key, **row) for key, row in enumerate(rows)]
    )
    weekly_df = models.fulfilment_anomaly_detection(spark, warehouse).where(
        "scope_name = 'seller'"
    )
    assert values(weekly_df.groupBy("seller_key").count()) == [
        (None, 1),
        (1, 10),
        (2, 4),
        (3, 1),
    ]
    anomalies_df = weekly_df.where("is_anomaly and seller_key < 3")
    assert values(anomalies_df, "seller_key", "week_start") == [(2, date(2023, 1, 15))]


def test_uplift_is_estimated_with_three_control_orders(spark):
    orders = [(None, 90), (None, 100), (None, 110), (7, 120), (7, 140)]
    facts = [
        make_fact_row(key, order_key=key, coupon_rule_key=rule, price=price)
        for key, (rule, price) in enumerate(orders)
    ]
    (estimate,) = models.coupon_uplift_estimate(
        spark, create_test_warehouse(spark, facts)
    ).collect()
    assert (
        estimate.value_uplift == pytest.approx(30)
        and 10 < estimate.value_uplift_error < 12
    )


def test_uplift_controls_for_category_confounding(spark):
    bed, lamp = 1, 2
    # Product, coupon rule, price, status, number of orders.
    orders = [
        (bed, None, 1000, "complete", 10),
        (bed, None, 1000, "canceled", 10),
        (lamp, None, 100, "complete", 80),
        (bed, 7, 1050, "complete", 30),
        (lamp, 7, 150, "complete", 10),
        (lamp, 8, 100, "complete", 10),
    ]
    columns = "product_key", "coupon_rule_key", "price", "status"
    items = [
        dict(zip(columns, order)) for *order, count in orders for _ in range(count)
    ]
    facts = [
        make_fact_row(key, order_key=key, region_name=f"r{key}", **item)
        for key, item in enumerate(items)
    ]
    warehouse = create_test_warehouse(
        spark, facts, product=[(bed, "Beds"), (lamp, "Lighting")]
    )
    result = models.coupon_uplift_estimate(spark, warehouse)
    summary_columns = "coupon_rule_key", "coupon_orders", "mean_traits_matched"
    assert values(result, *summary_columns, "value_uplift", "completion_uplift") == [
        pytest.approx((7, 40, 3.96, 50, 0.5 * 30 / 40), abs=0.005),
        pytest.approx((8, 10, 3.99, 0, 0), abs=0.005),
    ]


@pytest.mark.parametrize(
    "name",
    [
        "category_demand_forecast",
        "coupon_uplift_estimate",
        "fulfilment_anomaly_detection",
    ],
)
def test_edge_case_and_empty_tables_give_finite_results(
    spark, awkward_folder, empty_folder, name
):
    rows = values(getattr(models, name)(spark, awkward_folder))
    assert rows and all(
        np.isfinite(v) for row in rows for v in row if isinstance(v, float)
    )
    assert getattr(models, name)(spark, empty_folder).isEmpty()
