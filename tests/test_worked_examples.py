"""Test job outputs against hand-calculated results. All test data is synthetic."""

from datetime import datetime, timedelta
from decimal import Decimal

import pytest

from buyerscope.plans import backtest, cleaning, features, quality, scoring
from tests.marketplaces import make_clean_rows, write_marketplace

NEW_YEAR_EPOCH_SECONDS = 1_514_764_800
# Two centroids that differ only in spend.
SPEND_CENTROIDS = [(0, 0, -1, 0), (0, 0, 1, 0)]


def make_timestamp(days, hours=0):
    return datetime(2018, 1, 1) + timedelta(days, hours=hours)


@pytest.fixture(scope="module")
def shop(tmp_path_factory):
    """One person with three orders: a full one, one without a review and one without items."""
    rows = {
        "customers": [
            (f"c{n}", "ana", n * 1000, "town", "XYZ"[n - 1]) for n in (1, 2, 3)
        ],
        "geolocation": [(1000, -10.0, -40.0), (1000, -20.0, -50.0), (2000, -95.0, 0.0)],
        "category_translation": [("a", "apples"), ("b", "beans")],
        "products": [
            ("p", "b", 1.0, 1.0, 1.0, 100.0, 1.0, 1.0, 1.0),
            ("q", "a", 1.0, 1.0, 1.0, 400.0, 1.0, 1.0, 1.0),
        ],
        "market_orders": [
            (
                "o1",
                "c1",
                "delivered",
                make_timestamp(0),
                make_timestamp(0),
                make_timestamp(1),
                make_timestamp(5),
                make_timestamp(9),
            ),
            (
                "o2",
                "c2",
                "billed",
                make_timestamp(10),
                None,
                None,
                None,
                make_timestamp(400),
            ),
            (
                "o3",
                "c3",
                "delivered",
                make_timestamp(21),
                make_timestamp(21),
                make_timestamp(22),
                make_timestamp(30),
                make_timestamp(30),
            ),
        ],
        "order_items": [
            ("o1", 4, "p", "s1", make_timestamp(2), Decimal("10.00"), Decimal("1.00")),
            ("o1", 1, "q", "s2", make_timestamp(3), Decimal("25.00"), Decimal("4.00")),
            ("o1", 2, "p", "s1", make_timestamp(2), Decimal("10.00"), Decimal("1.00")),
            ("o2", 1, "q", "s2", make_timestamp(12), Decimal("25.00"), Decimal("0.00")),
        ],
        "order_payments": [
            ("o1", 2, "slip", 1, Decimal("11.00")),
            ("o1", 3, "card", 4, Decimal("40.00")),
            ("o2", 1, "slip", 3, Decimal("12.50")),
            ("o2", 2, "slip", 4, Decimal("12.50")),
            ("o3", 1, "slip", 0, Decimal("14.00")),
        ],
        "order_reviews": [
            (1, "r1", "o1", 5, "title", "text", make_timestamp(5), make_timestamp(6)),
            (2, "r2", "o1", 1, None, None, make_timestamp(5), make_timestamp(5)),
            (
                3,
                "r3",
                "o3",
                2,
                None,
                "text",
                make_timestamp(22),
                make_timestamp(28, hours=23),
            ),
        ],
    }
    return write_marketplace(tmp_path_factory.mktemp("shop"), rows)


@pytest.fixture(scope="module")
def spenders(tmp_path_factory):
    """Four customers order on day 0. On day 10, one reorders and a fifth places a first order."""
    initial_orders = [
        (customer_id, make_timestamp(0), amount, 4)
        for customer_id, amount in zip("abcd", ["10", "10", "30", "30"])
    ]
    later_orders = [
        ("a", make_timestamp(10), "20", 4),
        ("e", make_timestamp(10), "50", 4),
    ]
    return write_marketplace(
        tmp_path_factory.mktemp("spenders"),
        make_clean_rows(initial_orders + later_orders),
    )


def test_item_rollup(spark, shop):
    row = cleaning.order_item_rollup(spark, shop).filter("order_id = 'o1'").head()
    assert row[1:10] == (
        ["q", "p", "p"],
        ["s2", "s1", "s1"],
        make_timestamp(3),
        4,
        45,
        6,
        15,
        2,
        "beans",
    )
    assert row.mean_product_weight_g == 200


def test_payment_rollup(spark, shop):
    assert sorted(cleaning.order_payment_rollup(spark, shop).collect()) == [
        ("o1", 3, "card", 2, 51, 25.5, 40, 11),
        ("o2", 2, "slip", 4, 25, 12.5, 12.5, 12.5),
        ("o3", 1, "slip", 0, 14, 14, 14, 14),
    ]


def test_customer_features(spark, shop):
    assert features.customer_features(spark, shop).head().asDict() == {
        "customer_unique_id": "ana",
        "nb_orders": 3,
        "customer_state": "X",
        "customer_geolocation_lat": -15,
        "customer_geolocation_lng": -45,
        "last_order_time": NEW_YEAR_EPOCH_SECONDS + 21 * 86_400,
        "first_order_time": NEW_YEAR_EPOCH_SECONDS,
        "mean_time_between_orders": 10,
        "total_nb_items": 5,
        "mean_nb_items": 2.5,
        "mean_price": 35,
        "mean_freight_value": 3,
        "preferred_product_category_name": "apples",
        "share_review": 2 / 3,
        "share_review_comment_title": 1 / 3,
        "share_review_comment_message": 2 / 3,
        "mean_review_score": 3.5,
        "mean_time_for_review": -1,
        "preferred_payment_type": "slip",
        "total_payment_value": 90,
        "mean_payment_value": 30,
    }


def test_range_checks(spark, shop):
    failed_checks = quality.range_checks(spark, shop).filter("not passed").collect()
    assert {row[0]: (row.nb_checked, row.nb_violations) for row in failed_checks} == {
        "customer_zip_code_prefix": (3, 1),
        "customer_geolocation_lat": (2, 1),
        "order_estimated_delivery_date": (3, 1),
        "total_freight_value": (2, 1),
        "mean_freight_value": (2, 1),
        "mean_payment_installments": (3, 1),
    }


def test_segment_personas(spark, spenders):
    # Total spend per customer is 30, 10, 30, 30 and 50, so only the new customer is above the mean.
    assert sorted(
        scoring.segment_personas(spark, spenders, SPEND_CENTROIDS).collect()
    ) == [
        (0, 4, "occasional, fairly recent, low spend, fairly satisfied"),
        (1, 1, "rare, recent, high spend, fairly satisfied"),
    ]


def test_segment_contrasts(spark, spenders):
    contrasts = scoring.segment_contrasts(spark, spenders, SPEND_CENTROIDS).collect()
    contrasts = {row[:2]: row[2:] for row in contrasts}
    assert contrasts[0, "total_payment_value"] == pytest.approx(
        (4, 25, 30, -5 / 160**0.5, 100 / 160)
    )
    assert contrasts[1, "nb_orders"] == pytest.approx((1, 1, 1.2, -0.5, 0.01 / 0.16))
    assert contrasts[1, "mean_review_score"] == (1, 4, 4, None, None)


def test_feature_drift(spark, spenders):
    drift_df = backtest.feature_drift(spark, spenders, steps=1)
    [row] = drift_df.filter("feature = 'total_payment_value'").collect()
    assert row[:3] == ("middle", 1, make_timestamp(12))
    assert row[4:] == pytest.approx((30, 160**0.5, 1, 160**0.5 / 10))


def test_segment_repurchase(spark, spenders):
    repurchase_df = backtest.segment_repurchase(spark, spenders, SPEND_CENTROIDS)
    assert sorted(repurchase_df.collect()) == [(0, 2, 0.5, 1, 20), (1, 2, 0, 0, 0)]
