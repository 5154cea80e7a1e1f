"""Cleansing rules on small built rows."""

from datetime import date, datetime
from decimal import Decimal

from orderlake.operators import cleanse
from orderlake.operators.dedup import latest_per_key

CUSTOMER_SCHEMA = (
    "customer_id bigint, first_name string, last_name string, email string, phone string, "
    "address_line1 string, address_line2 string, city string, country string, postal_code string, "
    "date_of_birth date, gender string, loyalty_tier string, created_at timestamp_ntz, "
    "last_modified timestamp_ntz, is_active boolean, landed_at timestamp_ntz")
T0 = datetime(2025, 1, 1)


# Names, addresses and e-mails below are made up for the tests.
def customer(cid, email="a@b.co", first="ann", last="lee", city="rome", country="it",
             dob=None, modified=T0, landed=T0, tier="gold", gender="f"):
    return (cid, first, last, email, None, None, None, city, country, None, dob, gender, tier,
            T0, modified, True, landed)


def test_customer_text_is_trimmed_and_cased(spark):
    rows = [customer(1, email="  John.DOE@Example.COM ", first="  jOHN  ", last="o'neil mc",
                     city=" saint-évrard ", country=" greece ", gender=" m ", tier=" PLATINUM ")]
    out = cleanse.customers_current(spark.createDataFrame(rows, CUSTOMER_SCHEMA),
                                    date(2026, 1, 1)).first()
    assert out.email == "john.doe@example.com"
    assert out.first_name == "John"
    assert out.last_name == "O'neil Mc"
    assert out.city == "Saint-évrard"
    assert (out.country, out.gender, out.loyalty_tier) == ("GREECE", "M", "Platinum")


def test_email_validity_and_null_email(spark):
    emails = {1: "user@example.com", 2: "first.last+tag@mail.example.org", 3: "no-at-sign.com",
              4: "@example.com", 5: "user@", 6: "a b@c.de", 7: None}
    rows = [customer(k, email=v) for k, v in emails.items()]
    out = {r.customer_id: r for r in cleanse.customers_current(
        spark.createDataFrame(rows, CUSTOMER_SCHEMA), date(2026, 1, 1)).collect()}
    assert [out[k].email_valid for k in range(1, 8)] == [True, True, False, False, False, False, None]
    # The surrogate key of a NULL email hashes "<id>|".
    import hashlib
    assert out[7].customer_sk == hashlib.sha256(b"7|").hexdigest()
    assert out[1].customer_sk == hashlib.sha256(b"1|user@example.com").hexdigest()


def test_age_uses_days_over_365_25(spark):
    rows = [customer(1, dob=date(1985, 3, 15)), customer(2, dob=None),
            customer(3, dob=date(2010, 1, 1))]
    out = {r.customer_id: r.age for r in cleanse.customers_current(
        spark.createDataFrame(rows, CUSTOMER_SCHEMA), date(2026, 1, 1)).collect()}
    days = (date(2026, 1, 1) - date(1985, 3, 15)).days
    assert out[1] == int(days // 365.25) == 40
    assert out[2] is None
    assert out[3] == 16      # 5844 days is exactly 16 years of 365.25 days


def test_latest_version_wins_and_ties_are_deterministic(spark):
    jan, jun = datetime(2024, 1, 10), datetime(2024, 6, 10)
    rows = [customer(1, city="old", modified=jan, landed=jan),
            customer(1, city="new", modified=jun, landed=jun),
            # same change and landing time, different content: the greater row wins every time
            customer(2, city="b", modified=jan, landed=jan),
            customer(2, city="a", modified=jan, landed=jan),
            customer(3, city="later landing", modified=jan, landed=jun),
            customer(3, city="earlier landing", modified=jan, landed=jan)]
    df = spark.createDataFrame(rows, CUSTOMER_SCHEMA)
    for _ in range(2):
        out = {r.customer_id: r.city for r in
               latest_per_key(df.repartition(3), ["customer_id"], ["last_modified", "landed_at"])
               .collect()}
        assert out == {1: "new", 2: "b", 3: "later landing"}


PRODUCT_SCHEMA = (
    "product_id bigint, product_code string, product_name string, category string, "
    "subcategory string, brand string, unit_price decimal(10,2), cost_price decimal(10,2), "
    "weight_kg decimal(8,3), is_active boolean, created_at timestamp_ntz, "
    "last_modified timestamp_ntz, landed_at timestamp_ntz")


def product(pid, price, cost, modified=T0, code=" ab-1 ", category=" home & kitchen "):
    return (pid, code, " Lamp ", category, None, " Brand ", Decimal(price),
            None if cost is None else Decimal(cost), None, True, T0, modified, T0)


def test_products_need_a_positive_price_and_margin_rounds_half_away(spark):
    rows = [product(1, "99.99", "50.00"), product(2, "0.00", "1.00"), product(3, "-1.00", None),
            product(4, "8.00", "7.99"), product(5, "10.00", "0.00"), product(6, "10.00", None),
            product(7, "16.00", "15.99"),
            # the newest version has no price: the product is dropped, not rolled back
            product(8, "5.00", "1.00", modified=datetime(2024, 1, 1)),
            product(8, "0.00", "1.00", modified=datetime(2024, 2, 1))]
    out = {r.product_id: r for r in cleanse.products_current(
        spark.createDataFrame(rows, PRODUCT_SCHEMA)).collect()}
    assert sorted(out) == [1, 4, 5, 6, 7]
    assert out[1].margin_pct == 49.99
    assert out[4].margin_pct == 0.13        # 0.125 rounds away from zero
    assert out[7].margin_pct == 0.06        # 0.0625
    assert out[5].margin_pct is None and out[6].margin_pct is None
    assert (out[1].product_code, out[1].category, out[1].brand) == ("AB-1", "Home & Kitchen", "Brand")


ORDER_SCHEMA = (
    "order_id bigint, order_number string, customer_id bigint, store_id bigint, "
    "order_date timestamp_ntz, required_date timestamp_ntz, shipped_date timestamp_ntz, "
    "status string, shipping_cost decimal(8,2), discount_pct decimal(5,2), "
    "tax_amount decimal(10,2), total_amount decimal(12,2), payment_method string, notes string, "
    "created_at timestamp_ntz, last_modified timestamp_ntz, landed_at timestamp_ntz")


def order(oid, status="Delivered", shipping="5.00", discount="10.00", total="100.00",
          payment=" PayPal "):
    def d(v):
        return None if v is None else Decimal(v)
    return (oid, f" so-{oid} ", 1, 1, datetime(2025, 3, 4, 5, 6), None, None, status, d(shipping),
            d(discount), None, d(total), payment, None, T0, T0, T0)


def test_order_repairs_and_suspicious_flag(spark):
    rows = [order(1, shipping="-9.99", discount="150.00"), order(2, discount="-5.00"),
            order(3, shipping=None, discount=None), order(4, total="0.00", status=" delivered "),
            order(5, total="0.00", status="CANCELLED"), order(6, total=None, status="Pending")]
    out = {r.order_id: r for r in cleanse.orders_current(
        spark.createDataFrame(rows, ORDER_SCHEMA)).collect()}
    assert out[1].shipping_cost == Decimal("0.00") and out[1].discount_pct == Decimal("0.00")
    assert out[2].discount_pct == Decimal("0.00")
    assert out[3].shipping_cost is None and out[3].discount_pct is None
    assert [out[k].is_suspicious for k in (1, 4, 5, 6)] == [False, True, False, None]
    assert out[1].payment_method == "Paypal" and out[1].order_number == "SO-1"
    assert (out[1].order_year, out[1].order_month) == (2025, 3)


LINE_SCHEMA = (
    "line_id bigint, order_id bigint, product_id bigint, quantity int, unit_price decimal(10,2), "
    "discount_amt decimal(10,2), line_total decimal(12,2), created_at timestamp_ntz, "
    "last_modified timestamp_ntz, landed_at timestamp_ntz")


def test_order_lines_keep_positive_quantities_and_recompute_totals(spark):
    rows = [(1, 1, 1, 5, Decimal("2.50"), Decimal("1.00"), None, T0, T0, T0),
            (2, 1, 1, 0, Decimal("2.50"), Decimal("0.00"), None, T0, T0, T0),
            (3, 1, 1, -3, Decimal("2.50"), Decimal("0.00"), None, T0, T0, T0),
            (4, 1, 1, 10, Decimal("1.10"), None, None, T0, T0, T0),
            (5, 1, 1, 2, Decimal("0.00"), Decimal("0.00"), None, T0, T0, T0)]
    out = {r.line_id: r.line_total_calc for r in cleanse.order_lines_current(
        spark.createDataFrame(rows, LINE_SCHEMA)).collect()}
    assert out == {1: Decimal("11.50"), 4: None}
