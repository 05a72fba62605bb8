"""Edge-case tests for the audit rules, with hand-computed expected results."""

from tests.support.builders import make_df, july, make_sale
from tests.support.compare import assert_same_rows
from tillgate.plans.audits.arrivals import daily_volume
from tillgate.plans.audits.invoices import find_invoice_conflicts
from tillgate.plans.audits.labels import find_stale_labels
from tillgate.plans.audits.prices import suggest_price_repairs
from tillgate.schemas import TRANSACTION_SCHEMA
from tillgate.sources.tables import create_literal_df


def transactions(spark, *rows: dict):
    return create_literal_df(spark, rows, TRANSACTION_SCHEMA)


def test_suggests_repairs_only_for_unambiguous_prices(spark):
    expected = [("4,50", 4.5), ("$4.50 each", 4.5), ("-4,5", -4.5)]
    ambiguous_prices = (
        "n/a",
        "1,000",
        "2 for 5",
        "$.50",
        "4.50-",
        "(4.50)",
        "4.5k",
        "50%",
        "under 5",
    )
    expected += [(price, None) for price in ambiguous_prices]
    sales = transactions(
        spark, make_sale("A"), *(make_sale("A", price=price) for price, _ in expected)
    )
    assert_same_rows(
        suggest_price_repairs(sales).select("price", "proposed_price"), expected
    )


def test_recoverable_revenue_excludes_duplicates_and_negative_prices(spark):
    duplicates = [make_sale("A", price="4,50", quantity=2)] * 3
    sales = transactions(
        spark, *duplicates, make_sale("B", price="4,50"), make_sale("C", price="-4,50")
    )
    assert_same_rows(
        suggest_price_repairs(sales),
        [("4,50", 2, 3, 4.5, 13.5), ("-4,50", 1, 1, -4.5, None)],
    )


def make_category_changes(spark, *changes: tuple):
    rows = [("category", 1, *change) for change in changes]
    return make_df(
        spark, "dimension string, id long, label string, change_date date", rows
    )


def test_label_is_stale_from_day_after_change_until_reverted(spark):
    changes = [("Books", None), ("Media", july(2)), (None, july(3)), ("Books", july(5))]
    excluded_sales = [
        make_sale("A", 3),
        make_sale("B", 3, "0"),
        make_sale("C", 3, "4,50"),
    ]
    sales = transactions(
        spark, *(make_sale("A", day) for day in (None, *range(1, 7))), *excluded_sales
    )
    stale = find_stale_labels(make_category_changes(spark, *changes), sales, july(1))
    assert_same_rows(
        stale, [("daily", "category", 1, "Books", "Media", 2, july(3), july(4))]
    )


def test_initial_load_label_is_stale_on_change_date(spark):
    sheet_rows = make_category_changes(spark, ("Books", None), ("Media", july(2)))
    sales = transactions(spark, *(make_sale("A", day) for day in (1, 2, 3)))
    stale = find_stale_labels(sheet_rows, sales, july(3))
    expected = [("initial", 1, july(2)), ("daily", 1, july(3))]
    assert_same_rows(stale.select("mode", "transactions", "first_date"), expected)


def test_labels_are_normalized_before_comparison_and_reporting(spark):
    changes = [
        ("Food & Beverage", None),
        ("Food and Beverage", july(2)),
        ("Food", july(4)),
    ]
    sales = transactions(spark, make_sale("A", 3), make_sale("B", 5))
    stale = find_stale_labels(make_category_changes(spark, *changes), sales, july(1))
    expected = [("Food and Beverage", "Food", 1)]
    assert_same_rows(
        stale.select("loaded_label", "valid_label", "transactions"), expected
    )


def test_null_conflicts_with_value_but_not_with_null(spark):
    sales = transactions(
        spark,
        make_sale("A", 1),
        make_sale("A", None),
        make_sale("B", None),
        make_sale("B", None),
        make_sale(None, 1),
    )
    assert_same_rows(
        find_invoice_conflicts(sales), [("A", 2, 2, 1, 1, july(1), july(1))]
    )


def test_day_with_no_rows_is_flagged_as_low_volume(spark):
    days = [*range(1, 29), 30, 30, 31, 31, 31]
    volume = daily_volume(transactions(spark, *(make_sale("A", day) for day in days)))
    assert_same_rows(
        volume.filter(volume.received_on >= july(28)),
        [
            (july(28), 1, None, "unknown"),
            (july(29), 0, 1.0, "low"),
            (july(30), 2, 1.0, "usual"),
            (july(31), 3, 1.0, "high"),
        ],
    )
