"""Small staging tables built inside tests.

All names, ids and amounts here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import SparkSession

from kirana import schemas
from kirana.sources.staging import Staging

D = dt.date


def table(spark: SparkSession, name: str, rows: list[dict]):
    schema = schemas.STAGING[name]
    cols = [f.name for f in schema.fields]
    return spark.createDataFrame([tuple(r.get(c) for c in cols) for r in rows], schema)


def sale(txn, day, cust, prod, store, promo="No Promotion", qty=1, rev="100.00", profit="40.00",
         ret=0, load=None, disc="0.00"):
    rev_d = None if rev is None else Decimal(rev)
    profit_d = None if profit is None else Decimal(profit)
    return {
        "src_txn_id": txn, "sale_date": day, "sale_time": "10:00:00", "src_customer_id": cust,
        "src_product_id": prod, "src_store_id": store, "promotion_name": promo, "quantity": qty,
        "unit_price": rev_d, "discount_pct": Decimal(disc), "gross_revenue": rev_d,
        "standard_cost": None if rev_d is None or profit_d is None else rev_d - profit_d,
        "gross_profit": profit_d, "payment_method": "Cash", "channel": "In-Store", "return_flag": ret,
        "etl_load_date": load or (day + dt.timedelta(days=1) if day else D(2024, 1, 1)),
    }


def customer(cid, tier="Silver", reg=D(2019, 1, 1), load=D(2019, 1, 2), name="Test Person", active=1):
    return {
        "src_customer_id": cid, "full_name": name, "email": None, "phone": None, "dob": D(1990, 6, 1),
        "gender": "F", "city": "Testville", "state": "Avendra", "pincode": 100001,
        "registration_date": reg, "loyalty_tier": tier, "annual_income_bracket": "<3L",
        "is_active": active, "etl_load_date": load,
    }


def product(pid, category="Pantry", mrp="100.00", load=D(2019, 1, 2), active=1, name="Item"):
    return {
        "src_product_id": pid, "product_name": name, "category": category, "subcategory": "Sub",
        "brand": "Brand", "mrp": Decimal(mrp), "standard_cost": Decimal("60.00"),
        "weight_kg": Decimal("1.00"), "is_perishable": 0, "reorder_level": 5, "supplier_code": "S1",
        "launch_date": D(2018, 1, 1), "is_active": active, "etl_load_date": load,
    }


def store(sid, state="Avendra", name="Shop", load=D(2019, 1, 2)):
    return {
        "src_store_id": sid, "store_name": name, "store_format": "Market", "city": "Testville",
        "state": state, "store_tier": "Tier 1", "area_sqft": 1000, "opening_date": D(2015, 1, 1),
        "manager_name": "M", "staff_count": 10, "monthly_rent_lakh": Decimal("1.50"), "has_parking": 1,
        "is_active": 1, "etl_load_date": load,
    }


PROMOTIONS = [
    {"seq": 1, "promotion_name": "No Promotion", "promotion_type": "None", "discount_pct": Decimal("0.00"), "channel": "All"},
    {"seq": 2, "promotion_name": "Big Sale", "promotion_type": "Festival", "discount_pct": Decimal("20.00"), "channel": "All"},
]
REGIONS = [{"state": "Avendra", "region": "West"}]


def staging(spark, sales, customers, products, stores, changes=None) -> Staging:
    return Staging(
        sales=table(spark, "stg_sales", sales),
        customers=table(spark, "stg_customers", customers),
        products=table(spark, "stg_products", products),
        stores=table(spark, "stg_stores", stores),
        promotions=table(spark, "promotions", PROMOTIONS),
        region_map=table(spark, "region_map", REGIONS),
        changes=None if changes is None else table(spark, "customer_changes", changes),
    )
