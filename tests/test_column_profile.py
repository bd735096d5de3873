"""The column profile against plain sets of values."""

import os

import pyarrow.parquet as pq
import pytest

from kirana import queries
from tests.conftest import sample


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_profile_equals_counted_values(spark, folder):
    root = sample(folder)
    expected = set()
    for name in ("stg_sales", "stg_customers", "stg_products", "stg_stores"):
        table = pq.read_table(os.path.join(root, f"{name}.parquet"))
        for column in table.column_names:
            values = table[column].to_pylist()
            expected.add((name, column, len(values), values.count(None), len({v for v in values if v is not None})))
    rows = queries.staging_column_profile(spark, root).collect()
    assert len(rows) == len(expected) and {tuple(r) for r in rows} == expected


def test_profile_of_empty_tables(spark):
    from kirana.operators.quality import staging_column_profile
    from tests.builders import staging

    rows = staging_column_profile(staging(spark, [], [], [], [])).collect()
    assert rows and all(r.row_count == r.null_count == r.distinct_count == 0 for r in rows)
