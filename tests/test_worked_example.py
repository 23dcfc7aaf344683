"""Hand-computed results of the worked example (see tests/worked_example.py)."""

from __future__ import annotations

from decimal import Decimal

import pytest

from tests.worked_example import PARAMS, raw_frames
from tillwise.plans import dashboard, quality
from tillwise.plans.model import Model


@pytest.fixture(scope="module")
def model(spark):
    return Model.from_raw_frames(raw_frames(spark), PARAMS)


def by_key(df, key):
    return {r[key]: r for r in df.collect()}


def test_staging_counts(model):
    assert model.stg_orders.count() == 6
    assert model.stg_customers.count() == 6
    assert model.stg_order_items.count() == 7
    assert model.stg_products.count() == 2
    assert [tuple(r) for r in model.stg_category_translation.collect()] == [("livros", "books")]
    volumes = {r["product_id"]: r["product_volume_cm3"] for r in model.stg_products.collect()}
    assert volumes == {"p1": 1000.0, "p2": 0.0}


def test_first_valid_line_wins(model):
    o3 = by_key(model.stg_orders, "order_id")["o3"]
    assert o3["order_status"] == "shipped" and o3["order_approved_at"] is None
    lines = by_key(model.stg_order_items.where("order_id = 'o1' and order_item_id = 1"), "order_id")
    assert lines["o1"]["price"] == Decimal("500.00")
    o7 = model.stg_order_items.where("order_id = 'o7'").collect()
    assert [r["freight_value"] for r in o7] == [Decimal("2.50")]


def test_calendar_and_lines(model):
    assert model.dim_date.count() == 242
    assert model.fct_order_items.count() == 6


def test_sales_fact(model):
    sales = by_key(model.fct_sales, "order_id")
    assert set(sales) == {"o1", "o3", "o4", "o6", "o7"}  # o2 is under u1's other account
    expect = {
        "o1": (Decimal("530.00"), 2, 1, 1),
        "o3": (Decimal("90.00"), 1, 2, 1),
        "o4": (Decimal("100.00"), 1, 0, 1),
        "o6": (Decimal("0.00"), 0, None, 0),
        "o7": (Decimal("27.50"), 1, None, 0),
    }
    for order, (value, count, days, delivered) in expect.items():
        r = sales[order]
        assert (r["total_order_value"], r["order_item_count"], r["days_to_delivery"], r["is_delivered"]) == (
            value, count, days, delivered,
        )
    assert sorted(r["sales_id"] for r in sales.values()) == [1, 2, 3, 4, 5]


def test_monthly_marts(model):
    got = [tuple(r) for r in model.mart_monthly_sales.collect()]
    assert got == [
        ("2018-01", Decimal("530.00"), 1, Decimal("530.00")),
        ("2018-06", Decimal("190.00"), 2, Decimal("95.00")),
    ]
    assert [tuple(r) for r in model.analytics_monthly_revenue.collect()] == got


def test_product_mart(model):
    got = {r["product_category"]: tuple(r)[1:] for r in model.mart_product_sales.collect()}
    assert got == {
        "books": (Decimal("692.50"), 4, Decimal("165.00")),
        None: (Decimal("123.00"), 2, Decimal("55.00")),
    }


def test_risk_scoring(model):
    risk = by_key(model.analytics_customer_risk_scoring, "customer_unique_id")
    expect = {
        "u1": (243, Decimal("530.00"), 0.67, "CRITICAL", "Inactive > 90 days", 1),
        "u2": (91, Decimal("90.00"), 0.70, "HIGH", "Inactive > 90 days", 0),
        "u3": (90, Decimal("100.00"), 0.40, "MEDIUM", "Low purchase frequency", 0),
        "u4": (None, Decimal("0.00"), None, "VERY_LOW", "Low purchase frequency", 0),
        "u5": (48, Decimal("0.00"), 0.55, "LOW", "Low purchase frequency", 0),
        "u6": (2, Decimal("27.50"), 0.50, "VERY_LOW", "Low purchase frequency", 0),
    }
    for uid, values in expect.items():
        r = risk[uid]
        got = (r["days_since_last_purchase"], r["lifetime_value"], r["risk_score"], r["risk_category"],
               r["risk_reason"], r["alert_flag"])
        assert got == values, uid


def test_rfm(model):
    rfm = by_key(model.analytics_customer_rfm, "customer_unique_id")
    assert "u4" not in rfm
    expect = {
        "u1": (Decimal("530.00"), "5-1-1", "Need Activation"),
        "u2": (Decimal("90.00"), "4-2-3", "Need Activation"),
        "u3": (Decimal("100.00"), "3-3-2", "Others"),
        "u5": (None, "2-4-5", "At Risk"),
        "u6": (Decimal("27.50"), "1-5-4", "At Risk"),
    }
    for uid, (monetary, score, segment) in expect.items():
        r = rfm[uid]
        assert (r["monetary_value"], r["rfm_score"], r["rfm_segment"]) == (monetary, score, segment), uid


def test_invalid_order_dates(model):
    assert quality.check_order_dates(model.stg_orders).first()[0] == 1


def test_dashboard_cards(model):
    row = dashboard.headline_figures(
        model.dim_customers, model.analytics_customer_risk_scoring, model.analytics_monthly_revenue
    ).first()
    assert row["total_customers"] == 6
    assert row["critical_customers"] == 1
    assert row["total_revenue"] == Decimal("720.00")
    assert row["avg_order_value"] == pytest.approx(312.5)
    assert row["avg_risk_score"] == pytest.approx((0.67 + 0.70 + 0.40 + 0.55 + 0.50) / 5)


def test_no_orders(spark):
    raw = raw_frames(spark)
    raw["shop_orders"] = raw["shop_orders"].limit(0)
    raw["shop_order_items"] = raw["shop_order_items"].limit(0)
    m = Model.from_raw_frames(raw, PARAMS)
    assert m.dim_date.count() == 0
    assert m.fct_sales.count() == 0 and m.mart_monthly_sales.count() == 0
    assert m.analytics_customer_rfm.count() == 0
    risk = m.analytics_customer_risk_scoring.collect()
    assert len(risk) == 6 and {r.risk_category for r in risk} == {"VERY_LOW"}
    assert {r.risk_score for r in risk} == {None}
    assert dashboard.current_month_revenue(m.analytics_monthly_revenue).count() == 0
    assert dashboard.mom_growth(m.analytics_monthly_revenue).count() == 0
    cards = dashboard.headline_figures(m.dim_customers, m.analytics_customer_risk_scoring, m.analytics_monthly_revenue).first()
    assert cards.total_customers == 6 and cards.critical_customers == 0
    assert cards.total_revenue is None and cards.avg_order_value is None and cards.avg_risk_score is None
    breakdown = {r.risk_category: r.customers for r in dashboard.risk_category_breakdown(m.analytics_customer_risk_scoring).collect()}
    assert breakdown == {"CRITICAL": 0, "HIGH": 0, "MEDIUM": 0, "LOW": 0, "VERY_LOW": 6}


def test_gap_month_has_no_growth(spark):
    from decimal import Decimal as D

    monthly = spark.createDataFrame(
        [("2021-01", D("10.00"), 1, D("10.00")), ("2021-02", D("0.00"), 1, D("0.00")), ("2021-03", D("5.00"), 1, D("5.00")),
         ("2021-05", D("8.00"), 1, D("8.00"))],
        "year_month string, total_revenue decimal(18,2), total_orders long, avg_order_value decimal(18,2)",
    )
    got = {r.year_month: (r.prev_revenue, r.growth_pct) for r in dashboard.mom_growth(monthly).collect()}
    assert got == {
        "2021-01": (None, None),
        "2021-02": (D("10.00"), -100.0),
        "2021-03": (D("0.00"), None),
        "2021-05": (None, None),
    }


def test_histogram_bins_are_left_closed(spark):
    scores = spark.createDataFrame([(0.6,), (0.59,), (1.2,), (None,), (0.0,)], "risk_score double")
    got = {r.bin: (r.bin_start, r.bin_end, r.customers) for r in dashboard.risk_histogram(scores).collect()}
    assert got == {
        3: (Decimal("0.6"), Decimal("0.8"), 1),
        2: (Decimal("0.4"), Decimal("0.6"), 1),
        6: (Decimal("1.2"), Decimal("1.4"), 1),
        0: (Decimal("0.0"), Decimal("0.2"), 1),
        None: (None, None, 1),
    }


def test_top_customers_break_ties_by_id(spark):
    risk = spark.createDataFrame(
        [(f"u{i:02d}", Decimal("100.00") if i < 12 else Decimal(200 + i)) for i in range(15)],
        "customer_unique_id string, lifetime_value decimal(18,2)",
    )
    got = [(r["rank"], r.customer_unique_id) for r in dashboard.top_customers(risk).collect()]
    assert got[:4] == [(1, "u14"), (2, "u13"), (3, "u12"), (4, "u00")]
    assert len(got) == 10 and got[-1] == (10, "u06")
