"""Shared fixtures: one local Spark session and the sample staging folders.

The folder holding the ``sf0.001``, ``sf0.01`` and ``sf0.1`` samples comes from
the ``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import math
import os
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import SparkSession

from kirana.session import recommended_conf


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


def sample(scale: str = "sf0.01") -> str:
    return os.path.join(data_root(), scale)


@pytest.fixture(scope="session")
def spark():
    builder = (
        SparkSession.builder.master("local[8]")
        .appName("kirana-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "6g")
        .config("spark.sql.session.timeZone", "UTC")
    )
    for k, v in recommended_conf().items():
        builder = builder.config(k, v)
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return sample("sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return sample("sf0.001")


@pytest.fixture(scope="session")
def odd() -> str:
    return sample("odd")


def _norm(v):
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return v.item()
        except (AttributeError, ValueError):
            return v
    return v


def rows_of(df) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def duck_rows(root: str, sql: str, tables=None) -> tuple[list[str], list[tuple]]:
    import duckdb

    con = duckdb.connect()
    names = tables or [
        "stg_sales", "stg_customers", "stg_products", "stg_stores", "promotions",
        "region_map", "customer_changes",
    ]
    for t in names:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    out = [tuple(_norm(x) for x in r) for r in cur.fetchall()]
    con.close()
    return cols, out


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def assert_same_rows(actual, expected, ordered=False, tol=1e-9):
    assert len(actual) == len(expected), f"row counts differ: {len(actual)} vs {len(expected)}"
    a = actual if ordered else sorted(actual, key=_key)
    e = expected if ordered else sorted(expected, key=_key)
    for i, (ra, re_) in enumerate(zip(a, e)):
        assert len(ra) == len(re_), f"row {i}: width {len(ra)} vs {len(re_)}"
        for j, (x, y) in enumerate(zip(ra, re_)):
            if isinstance(x, float) or isinstance(y, float):
                if x is None or y is None:
                    assert x is None and y is None, f"row {i} col {j}: {x!r} vs {y!r}\n{ra}\n{re_}"
                else:
                    assert abs(float(x) - float(y)) <= tol * max(1.0, abs(float(y))), (
                        f"row {i} col {j}: {x!r} vs {y!r}\n{ra}\n{re_}"
                    )
            else:
                assert x == y, f"row {i} col {j}: {x!r} vs {y!r}\n{ra}\n{re_}"
