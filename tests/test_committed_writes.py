"""Half-written folders are not taken for finished ones; exports keep quotes and nulls."""

import datetime as dt
import json
import os
import tempfile

from pyspark.sql import functions as F

from tests.builders import D, customer, product, sale, staging, store
from tests.conftest import sample

from kirana import queries
from kirana.jobs import warehouse as jobs
from kirana.jobs.history import replay_days
from kirana.operators.star import LenientStar
from kirana.session import is_committed
from kirana.sources.staging import read_staging, read_table, write_csv


def _scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_replay_repeats_a_day_that_was_half_written(spark):
    star = LenientStar(read_staging(spark, sample("sf0.001")))
    days = [dt.date(2021, 1, 1), dt.date(2021, 1, 2)]
    ids = [r[0] for r in star.dim_customer.where("customer_id is not null").select("customer_id").limit(2).collect()]
    changes = spark.createDataFrame([(i, d, n, "Platinum") for n, (i, d) in enumerate(zip(ids, days))],
                                    "customer_id long, effective_date date, seq long, loyalty_tier string")
    out = _scratch()
    expected = replay_days(spark, star.dim_customer, changes, out).count()
    last = os.path.join(out, f"day={days[1]}")
    assert is_committed(spark, last)
    spark.read.parquet(last).limit(1).write.mode("overwrite").parquet(last + "-half")
    os.rename(last, last + "-whole")
    os.rename(last + "-half", last)
    os.rename(os.path.join(last, "_SUCCESS"), os.path.join(out, "marker"))
    assert replay_days(spark, star.dim_customer, changes, out).count() == expected


def test_csv_keeps_doubled_quotes_and_line_breaks(spark):
    """A made-up store name with quotes, a comma and a line break."""
    root = _scratch()
    stores = read_table(spark, sample("sf0.001"), "stg_stores")
    name = 'Shop ""A"", "Main"\nhall'
    changed = stores.limit(1).selectExpr(*[f"'{name}' store_name" if c == "store_name" else c for c in stores.columns])
    expected = changed.collect()
    write_csv(changed, os.path.join(root, "stg_stores.csv"))
    assert read_table(spark, root, "stg_stores", fmt="csv").collect() == expected
    text = ",".join(stores.columns) + "\n" + ",".join('"Shop ""A"", Main"' if c == "store_name" else "" for c in stores.columns)
    with open(os.path.join(_scratch(), "stg_stores.csv"), "w") as f:
        f.write(text)
    row = read_table(spark, os.path.dirname(f.name), "stg_stores", fmt="csv").first()
    assert row.store_name == 'Shop "A", Main' and row.city is None


def test_console_report_keeps_null_fields(spark):
    rows = queries.console_report(spark, sample("sf0.001")).where("report_order = 1").collect()
    assert len({tuple(json.loads(r.row_json)) for r in rows}) == 1


def test_undated_sales_are_set_aside(spark):
    st = read_staging(spark, sample("sf0.001"))
    out = _scratch()
    dated = st.sales.where("etl_load_date is not null")
    jobs.incremental_sales_load(spark, st.with_sales(dated), out)
    undated = dated.limit(5).selectExpr(*["cast(null as date) etl_load_date" if c == "etl_load_date" else c for c in dated.columns])
    again = jobs.incremental_sales_load(spark, st.with_sales(dated.union(undated)), out)
    assert again.count() == 0
    assert spark.read.parquet(os.path.join(out, "undated_sales")).count() == 5


def test_undated_sales_of_the_first_load_are_not_listed_again(spark):
    """Made-up arrivals: two undated sales come with the first load, and again with one more."""
    days = [D(2021, 1, 2), None, None, None]
    sales = [{**sale(i, D(2021, 1, 1), 7, 1, 1), "etl_load_date": day} for i, day in enumerate(days, 1)]
    st = staging(spark, sales, [customer(7)], [product(1)], [store(1)])
    out = _scratch()
    assert jobs.incremental_sales_load(spark, st.with_sales(st.sales.where("src_txn_id < 4")), out).count() == 3
    assert jobs.incremental_sales_load(spark, st, out).count() == 0
    assert [r.src_txn_id for r in spark.read.parquet(os.path.join(out, "undated_sales")).collect()] == [4]


def test_a_half_written_load_is_done_again(spark):
    st = read_staging(spark, sample("sf0.001"))
    out = _scratch()
    days = [r[0] for r in st.sales.where("etl_load_date is not null").select("etl_load_date").distinct().orderBy("etl_load_date").collect()]
    early = st.with_sales(st.sales.where(F.col("etl_load_date") <= days[len(days) // 2]))
    first = jobs.incremental_sales_load(spark, early, out)
    newest = first.limit(3).withColumn("etl_load_date", F.lit(days[-1]))
    # Rows of a load that stopped before it was marked as finished.
    unmarked = newest.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
    unmarked.partitionBy("etl_batch_id").parquet(os.path.join(out, "fact_sales", "load=stopped"))
    jobs.incremental_sales_load(spark, st, out)
    loaded = jobs.loaded_sales(spark, out)
    dated = st.sales.where("etl_load_date is not null").count()
    assert loaded.count() == dated
    assert loaded.agg(F.max("sales_key"), F.count_distinct("sales_key")).first() == (dated, dated)


def test_history_is_written_with_its_rejected_changes(spark):
    _, applied = queries._history(spark, sample("sf0.001"))
    assert applied.rejected.first()[0] >= 0
    assert len(applied.dimension.inputFiles()) > 0
