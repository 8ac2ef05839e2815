"""A hand-sized marketplace, made up for the tests, whose expected marts and reports were
worked out by hand."""

from __future__ import annotations

from commerce_marts.sources.schemas import RAW_SCHEMAS


def _rows(schema, rows):
    names = [f.name for f in schema.fields]
    out = []
    for r in rows:
        full = {n: None for n in names}
        full.update(r)
        out.append(tuple(full[n] for n in names))
    return out


def golden_tables(spark):
    t = {
        "dim_customer": [
            dict(customer_id="c1", customer_unique_id="u1", customer_city=" sao paulo ", customer_state=" sp"),
            dict(customer_id="c2", customer_unique_id="u1", customer_city="embu-guacu", customer_state="Rj "),
            dict(customer_id="c3", customer_unique_id="u3", customer_city=None, customer_state="MG"),
        ],
        "dim_seller": [dict(seller_id="s1"), dict(seller_id="s2"), dict(seller_id="s3")],
        "dim_product_category": [dict(product_category_name="toys", product_category_name_english="toys_en")],
        "dim_product": [
            dict(product_id="p1", product_category_name="toys"),
            dict(product_id="p2", product_category_name="promo"),
            dict(product_id="p3", product_category_name=None),
            dict(product_id="p4", product_category_name="toys"),
        ],
        "fact_order": [
            dict(order_id="o1", customer_id="c1", order_status="delivered",
                 order_purchase_timestamp="2018-01-01 23:59:00", order_approved_at="2018-01-02 01:29:00",
                 order_delivered_customer_date="2018-01-08 12:00:00",
                 order_estimated_delivery_date="2018-01-10 00:00:00"),
            dict(order_id="o2", customer_id="c1", order_status="canceled",
                 order_purchase_timestamp="2018-01-02 00:01:00"),
            dict(order_id="o3", customer_id="c2", order_status="shipped",
                 order_purchase_timestamp="2018-02-01 10:00:00", order_approved_at="2018-02-01 10:00:00"),
            dict(order_id="o4", customer_id="c2", order_status=None,
                 order_purchase_timestamp="2018-02-03 10:00:00"),
        ],
        "fact_order_item": [
            dict(order_id="o1", order_item_id=1, product_id="p1", seller_id="s1", price=10.0, freight_value=1.0),
            dict(order_id="o1", order_item_id=2, product_id="p1", seller_id="s1", price=10.0, freight_value=1.0),
            dict(order_id="o1", order_item_id=3, product_id="p2", seller_id="s2", price=-5.0, freight_value=None),
            dict(order_id="o1", order_item_id=4, product_id="p3", seller_id="s2", price=4.0, freight_value=0.5),
            dict(order_id="o2", order_item_id=1, product_id="p1", seller_id="s1", price=30.0, freight_value=3.0),
            dict(order_id="o4", order_item_id=1, product_id="p2", seller_id="s2", price=8.0, freight_value=2.0),
        ],
        "fact_order_payment": [
            dict(order_id="o1", payment_sequential=1, payment_type="voucher", payment_value=6.5),
            dict(order_id="o1", payment_sequential=2, payment_type="credit_card", payment_value=20.0),
            dict(order_id="o2", payment_sequential=1, payment_type="boleto", payment_value=33.0),
            dict(order_id="o4", payment_sequential=1, payment_type=None, payment_value=-1.0),
        ],
        "fact_order_review": [
            dict(review_id="r1", order_id="o1", review_score=7),
            dict(review_id="r2", order_id="o1", review_score=4),
            dict(review_id="r3", order_id="o4", review_score=0),
            dict(review_id="r4", order_id="o3", review_score=None),
        ],
    }
    return {name: spark.createDataFrame(_rows(RAW_SCHEMAS[name], rows), RAW_SCHEMAS[name]) for name, rows in t.items()}
