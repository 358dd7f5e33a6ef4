"""Reports on small synthetic inputs with hand-computed results, covering each tie-break, boundary and null rule once.

These tests do not use the reference SQL, so they catch rules that both the code and its SQL get wrong.
"""

import datetime as dt
import unicodedata
from decimal import Decimal

import pytest

from cartloom.registry import discover_queries
from tests.building import parse_timestamp, make_landed_lines, rows, write_shop
from tests.comparing import assert_same_rows

NAN, INFINITY = float("nan"), float("inf")
ORDER_TIMESTAMP_COLUMNS = "order_purchase_timestamp order_delivered_customer_date order_estimated_delivery_date"


def day(day_of_month, hour=0, second=0):
    return dt.datetime(2018, 1, day_of_month, hour, 0, second)


def date(day_of_month):
    return dt.date(2018, 1, day_of_month)


@pytest.fixture
def run(spark, tmp_path):
    return lambda query_name, **tables: discover_queries()[query_name](
        spark, write_shop(tmp_path, tables)
    )


def test_cube_distinguishes_null_values_from_subtotals(run):
    result = run(
        "sales_cube",
        shop_orders=rows(
            "order_id customer_id order_purchase_timestamp",
            ("o1", "c1", parse_timestamp("2017-12-31")),
            ("o1", None, day(31, 23)),
            ("o2", None, day(1)),
            (None, "c1", day(1)),
        ),
        shop_customers=rows(
            "customer_id customer_state", ("c1", "SP"), ("c1", "rj"), (None, "zz")
        ),
        order_items=rows(
            "order_id price",
            ("o1", 2.0),
            ("o1", 2.0),
            ("o2", None),
            ("o3", 9.0),
            (None, 9.0),
        ),
    )
    by_state = [("rj", None, 2, 1, 4.0, None), (None, None, 1, 1, None, None)]
    all_states = [(None, None, 3, 2, 4.0, None)]
    expected = [
        (grouping_id, None if grouping_id & 4 else date(1), *cell)
        for grouping_id in range(8)
        for cell in (all_states if grouping_id & 2 else by_state)
    ]
    assert_same_rows(result, expected)


def test_shipment_at_deadline_is_on_time_and_each_order_is_scored_once(run):
    result = run(
        "seller_scorecard",
        order_items=rows(
            "seller_id order_id shipping_limit_date price",
            *[
                ("s1", "o1", day(1), 1.0),
                ("s1", "o1", day(3), 1.0),
                ("s1", "o2", day(3), None),
            ],
            *[("s1", "o3", day(3), 1.0), ("s1", None, day(3), 1.0)],
            *[("s2", "o4", None, None), (None, "o1", day(1), 5.0)],
        ),
        shop_orders=rows(
            "order_id order_delivered_carrier_date",
            *[("o1", day(3)), ("o2", day(1)), ("o2", day(3, 0, 1)), ("o4", day(9))],
        ),
        order_reviews=rows(
            "order_id review_score",
            ("o1", 1),
            ("o1", 1),
            ("o1", 4),
            ("o2", 5),
            ("o2", 6),
            ("o4", 0),
        ),
    )
    assert_same_rows(
        result,
        [("s1", 5, 3, 4.0, None, 0.5, 2, 3.5), ("s2", 1, 1, None, None, None, 0, None)],
    )


def test_weights_round_up_and_invalid_amounts_are_excluded(run):
    invalid_amounts = [
        (0.0, 1.0),
        (NAN, 1.0),
        (INFINITY, 1.0),
        (None, 1.0),
        (1.0, -0.01),
        (1.0, NAN),
        (1.0, None),
    ]
    result = run(
        "freight_by_weight",
        products=rows(
            "product_id product_weight_g",
            ("kilo", 1000),
            ("over", 5),
            ("over", 1001),
            ("zero", 0),
        ),
        order_items=rows(
            "product_id price freight_value",
            *[
                ("kilo", 10.0, 0.0),
                ("kilo", 30.0, 4.0),
                ("over", 2.0, 1.0),
                ("zero", 1.0, 3.0),
                ("new", 1.0, 1.0),
            ],
            *[("kilo", *amounts) for amounts in invalid_amounts],
        ),
    )
    assert_same_rows(
        result,
        [
            (None, 1, 2, 1, 2.0, 0.1),
            (None, 2, 1, 0, 1.0, 0.5),
            (None, None, 2, 0, 2.0, 2.0),
        ],
    )


def test_rolling_weekly_total_excludes_sale_on_eighth_day(run):
    result = run(
        "daily_sales_trend",
        shop_orders=rows(
            "order_id order_purchase_timestamp",
            ("o1", day(1, 23)),
            ("o2", day(2)),
            ("o2", day(8)),
            ("o3", None),
        ),
        products=rows("product_id product_category_name", ("p", "Toys"), ("p", "art")),
        order_items=rows(
            "order_id product_id price",
            ("o1", "p", 5.0),
            ("o1", "p", None),
            ("o2", "x", 3.0),
            ("o3", "p", 9.0),
        ),
    )
    expected = [
        ("art", date(1), 2, 5.0, 0.0, 5.0, 5.0),
        ("art", date(8), 0, 0.0, 0.0, 0.0, 5.0),
    ]
    expected += [
        ("art", date(day_of_month), 0, 0.0, 0.0, 5.0, 5.0)
        for day_of_month in range(2, 8)
    ]
    expected += [
        (None, date(day_of_month), 0, 0.0, 0.0, 0.0, 0.0)
        for day_of_month in range(1, 8)
    ]
    assert_same_rows(result, [*expected, (None, date(8), 1, 3.0, 0.0, 3.0, 3.0)])


def test_abc_class_thresholds_are_inclusive_and_ties_break_by_smallest_id(run):
    prices = [
        ("top", 79.995),
        ("b", 5.0),
        ("B", 5.0),
        ("a", 4.99),
        ("a", 0.01),
        ("c", 5.0),
    ]
    excluded_rows = [("c", 0.009), ("c", 1e9), ("d", NAN), (None, 7.0)]
    result = run(
        "product_abc_classes",
        order_items=rows("product_id price", *prices, *excluded_rows),
    )
    revenue = Decimal("5.00")
    tied_rows = [
        ("B", revenue, 2, 0.85, "B"),
        ("a", revenue, 3, 0.9, "B"),
        ("b", revenue, 4, 0.95, "B"),
        ("c", revenue, 5, 1.0, "C"),
    ]
    assert_same_rows(result, [("top", Decimal("80.00"), 1, 0.8, "A"), *tied_rows])


def test_order_is_overdue_on_estimated_date_and_closed_on_delivery_date(run):
    result = run(
        "open_order_backlog",
        shop_orders=rows(
            f"order_id order_status {ORDER_TIMESTAMP_COLUMNS}",
            ("late", None, day(1), day(3, 23), day(2, 12)),
            ("unpromised", "Canceled", day(1), None, None),
            ("same day", None, day(2, 1), day(2, 5), day(1)),
            ("backwards", None, day(4), day(1), day(1)),
            ("promised early", None, day(4), None, day(1)),
            ("called off", None, day(9), None, None),
            ("called off", "unavailable", None, None, None),
            (None, None, day(9), None, None),
        ),
    )
    assert_same_rows(
        result,
        [
            (date(1), 2, 2, 0),
            (date(2), 1, 2, 1),
            (date(3), 0, 1, 0),
            (date(4), 2, 2, 1),
        ],
    )


def test_percentiles_are_discrete_and_delivery_on_estimated_date_is_on_time(run):
    result = run(
        "delivery_times_by_state",
        shop_orders=rows(
            f"order_id order_status {ORDER_TIMESTAMP_COLUMNS}",
            ("o1", "delivered", day(1), day(1), None),
            ("o2", "delivered", day(1), day(2, 12), day(2)),
            ("o2", "shipped", day(1), day(30), day(2)),
            ("o3", "delivered", day(1), day(3), day(2, 23)),
            ("o4", "delivered", day(1), day(5, 12), None),
            ("o5", "delivered", day(1, 0, 1), day(1), day(1)),
            ("o6", "Delivered", day(1), day(9), day(1)),
        ),
    )
    assert_same_rows(result, [(None, date(1), 4, 2.0, 1.5, 4.5, 0.5)])


def test_highest_change_id_breaks_timestamp_ties_and_null_is_a_status(run):
    change_log = [
        (9, 1, False, "new"),
        (3, 2, False, "paid"),
        (4, 2, False, "new"),
        (5, 3, False, None),
        (6, 4, False, None),
    ]
    change_log += [(2, 5, True, "paid"), (1, 6, False, "new")]
    changes = [
        ("o", change_id, day(change_day), day(20 - change_day), *state)
        for change_id, change_day, *state in change_log
    ]
    columns = "order_id change_id changed_at received_at is_deleted order_status"
    expected = [
        ("o", 1, "new", day(1), day(3), False),
        ("o", 2, None, day(3), day(5), False),
    ]
    expected += [
        ("o", 3, "deleted", day(5), day(6), False),
        ("o", 4, "new", day(6), None, True),
    ]
    assert_same_rows(
        run("order_status_history", order_changes=rows(columns, *changes)), expected
    )


def test_exact_duplicates_are_not_conflicts_and_null_foreign_keys_are_not_orphans(run):
    result = run(
        "key_integrity_report",
        shop_orders=rows(
            "order_id customer_id",
            *[("o1", "c")] * 3,
            ("o2", "c"),
            ("o2", None),
            (None, "x"),
            (None, "y"),
        ),
        order_items=rows(
            "order_id order_item_id product_id",
            ("o1", None, None),
            ("o1", None, None),
            ("O2", "1", "p"),
        ),
        shop_customers=rows("customer_id", ("c",), (None,)),
    ).collect()
    failures = {
        ("shop_orders", 7): dict(
            null_key=2,
            repeated_row=2,
            conflicting_key=1,
            unknown_customer=2,
            no_items=2,
        ),
        ("order_items", 3): dict(
            null_key=2, repeated_row=1, unknown_order=1, unknown_product=1
        ),
        ("shop_customers", 2): dict(null_key=1),
    }
    expected = [
        (table, *failure, size)
        for (table, size), counts in failures.items()
        for failure in counts.items()
    ]
    assert len(result) == 21
    assert_same_rows([row for row in result if row.failures], expected)


def test_price_at_four_times_or_a_quarter_of_median_is_not_an_outlier(run):
    prices = {
        "judged": [-1.0, 1.99, 2.0, 8.0, 9.0, 32.0, 32.01, 32.01, NAN, INFINITY],
        "five": [1.0, 1.0, 1.0, 1.0, 5.0],
        "four": [1.0, 1.0, 1.0, 99.0, None],
        "free": [0.0, 0.0, 0.0, 5.0, 5.0],
        None: [1.0, 1.0, 1.0, 1.0, 5.0],
    }
    items = rows(
        "product_id price",
        *[(product, price) for product in prices for price in prices[product]],
    )
    expected = [("judged", price, 8.0, "low") for price in (-1.0, 1.99)] + [
        ("judged", 32.01, 8.0, "high")
    ] * 2
    result = run("price_outliers", order_items=items).select(
        "product_id", "price", "median_price", "direction"
    )
    assert_same_rows(result, [*expected, ("five", 5.0, 1.0, "high")])


@pytest.mark.parametrize("baskets, frequent", [(10, True), (2500, True), (2501, False)])
def test_frequent_category_sets_require_min_basket_count_and_min_support(
    run, baskets, frequent
):
    product_orders = {
        "a": range(baskets),
        "B": [*range(5), 0],
        "c": range(4),
        "unlisted": [-1],
    }
    result = run(
        "frequent_category_sets",
        products=rows(
            "product_id product_category_name",
            ("a", "a"),
            ("a", "A"),
            ("B", "B"),
            ("c", "c"),
        ),
        order_items=rows(
            "order_id product_id",
            (None, "c"),
            *[
                (str(order), product)
                for product in product_orders
                for order in product_orders[product]
            ],
        ),
    )
    borderline_sets = [(["B"], 1, 5, 5 / baskets), (["B", "a"], 2, 5, 5 / baskets)]
    assert_same_rows(result, [(["a"], 1, baskets, 1.0), *borderline_sets * frequent])


def test_product_family_edge_requires_two_orders_and_at_least_five_percent_overlap(run):
    product_orders = {
        "hub": range(40),
        "a": [0, 1],
        "Z": [2, 3],
        "just short": [4, 5, 99],
        "once": [6, 6],
        "twin": [6],
    }
    items = rows(
        "order_id product_id",
        (None, "lost"),
        *[
            (str(order), product)
            for product in product_orders
            for order in product_orders[product]
        ],
    )
    singletons = [
        (product, product, 1, 0) for product in ("just short", "once", "twin")
    ]
    family = [("hub", "Z", 3, 2), ("a", "Z", 3, 1), ("Z", "Z", 3, 1)]
    assert_same_rows(run("product_families", order_items=items), family + singletons)


def test_identities_merge_on_shared_customer_ids_but_not_on_nulls(run):
    cutoff = parse_timestamp("2018-07-30")
    before_cutoff = parse_timestamp("2018-07-29 23:59:59")
    id_pairs = [
        ("c1", "b"),
        ("c1", "c"),
        ("c2", "c"),
        ("c2", "Z"),
        ("c3", "d"),
        ("c3", None),
        (None, "d"),
        (None, "e"),
    ]
    result = run(
        "customer_identity_groups",
        shop_customers=rows("customer_id customer_unique_id", *id_pairs),
        shop_orders=rows(
            "customer_id order_status order_purchase_timestamp",
            *[
                ("c1", "delivered", cutoff),
                ("c2", "delivered", before_cutoff),
                ("c3", "delivered", before_cutoff),
            ],
            *[("c3", "shipped", cutoff), (None, "delivered", cutoff)],
        ),
    )
    expected = [(person, "Z", 3, cutoff, "retained") for person in "bcZ"]
    assert_same_rows(
        result,
        [
            *expected,
            ("d", "d", 1, before_cutoff, "churned"),
            ("e", "e", 1, None, "retained"),
        ],
    )


def test_review_ties_are_broken_by_next_sort_column(run):
    """For order n, the rows tie on the first n columns. The winner is higher in the next and lower in the rest."""
    columns = "review_answer_timestamp review_creation_date review_id review_score"
    columns += " review_comment_title review_comment_message"
    higher = (day(2), day(1), "a", 5, "", "z")
    lower = (day(1), None, "Z", 1, None, "y")
    winners = [(str(n), *higher[: n + 1], *lower[n + 1 :]) for n in range(6)]
    losers = [(str(n), *higher[:n], lower[n], *higher[n + 1 :]) for n in range(6)]
    invalid = [("0", day(9), None, "r", 6, None, None), (None, *higher)]
    result = run(
        "latest_review_per_order",
        order_reviews=rows(f"order_id {columns}", *losers * 2, *winners, *invalid),
    )
    assert_same_rows(
        result.select("order_id", *columns.split(), "version_count"),
        [(*row, 2) for row in winners],
    )


def test_normalized_words_count_once_per_comment_and_require_five_comments(run):
    decomposed = unicodedata.normalize("NFD", "NÃO")
    comments = [
        (1, "não não bom"),
        (2, f"{decomposed},bom"),
        (3, "1não_bom"),
        (4, "Não bom"),
        (5, "não nao"),
    ]
    edge_cases = [
        (1, "não não bom"),
        (0, "não bom"),
        (1, None),
        (5, "..."),
        (5, ""),
        (4, ""),
    ]
    result = run(
        "complaint_words",
        order_reviews=rows(
            "review_score review_comment_message", *comments, *edge_cases
        ),
    )
    assert_same_rows(result, [("não", 5, 2, 3.0, 1.6)])


def test_empty_lines_count_only_inside_a_record_and_eof_terminates_a_record(run):
    lines = make_landed_lines(
        "order_reviews", "full", '"header\n\r\n \n"a\n\r\n\nb"\n"x""y"\n"open\nrest\n'
    )
    lines += make_landed_lines("order_reviews", "bare", "header\n") + make_landed_lines(
        "orders", "other", "header\nrow\n"
    )
    expected = [("full", 6, 4, 2, 2, 4), ("bare", 0, 0, 0, 0, 0)]
    assert_same_rows(run("review_line_split_report", extract_lines=lines), expected)


def test_restatement_replaces_all_rows_of_an_order_with_latest_change(run):
    result = run(
        "sales_mart_restatement",
        order_items=rows(
            "order_id price",
            ("o1", 4.0),
            ("o1", 6.0),
            ("o2", 1.0),
            ("o3", 100.0),
            ("o4", 7.0),
        ),
        shop_orders=rows(
            "order_id order_status",
            ("o1", "new"),
            ("o1", "new"),
            ("o2", None),
            ("o4", "new"),
        ),
        order_changes=rows(
            "order_id change_id changed_at is_deleted order_status",
            *[
                ("o1", 9, day(1), False, "lost"),
                ("o1", 1, day(2), False, "paid"),
                ("o1", 2, day(2), False, "sent"),
            ],
            *[
                ("o2", 3, day(1), True, None),
                ("o3", 4, day(1), False, "new"),
                ("no items", 5, day(1), False, "new"),
            ],
        ),
    )
    assert_same_rows(
        result,
        [("new", 1, 1, 20.0, 100.0), ("sent", 0, 1, 0.0, 10.0), (None, 1, 0, 1.0, 0.0)],
    )


def test_detects_resent_files_by_identical_data_lines_in_same_order(run):
    contents = dict(
        b="h\n1\n2\n",
        a="H\r\n1\r\n2\r\n",
        swapped="h\n2\n1\n",
        longer="h\n1\n2\n2\n",
        x="h",
        y="h",
    )
    lines = [
        line
        for name, content in contents.items()
        for line in make_landed_lines("orders", name, content)
    ]
    result = run(
        "extract_resent_files",
        extract_lines=lines + make_landed_lines("products", "A", contents["b"]),
    )
    assert_same_rows(result, [("orders", "b", "a", 2)])


def test_city_is_standardized_to_most_common_spelling_and_ties_break_lexicographically(
    run,
):
    decomposed = unicodedata.normalize("NFD", " São  Luís")
    raw_addresses = [
        ("123", "são luís", " sp"),
        ("12345", "são luís", "SP"),
        ("123456", decomposed, "SP"),
    ]
    raw_addresses += [("1a", "rio", None), ("", "Rio", None), (None, None, None)]
    expected = [("00123", "são luís", "SP", True), ("12345", "são luís", "SP", False)]
    expected += [
        ("123456", "são luís", "SP", True),
        ("1a", "Rio", None, True),
        ("", "Rio", None, False),
    ]
    customers = rows(
        "customer_zip_code_prefix customer_city customer_state", *raw_addresses
    )
    result = run("customer_standard_addresses", shop_customers=customers).drop(
        "customer_id", "customer_unique_id"
    )
    assert_same_rows(result, [*expected, (None, None, None, False)])
