"""Customer exports loaded singly, together and again give one history.  All customers are made up."""

import tempfile

from pyspark.sql import functions as F

from kirana.jobs.customer_exports import customer_history, load_customer_exports
from kirana.sources.staging import read_table
from tests.builders import D, customer, table
from tests.conftest import sample


def _scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def _rows(df):
    return sorted(map(tuple, df.collect()))


def test_versions_written_out(spark):
    exports = [
        customer(7, reg=D(2020, 1, 1), load=D(2020, 1, 5)), customer(3, reg=D(2020, 3, 1), load=D(2020, 1, 5)),
        customer(7, reg=D(2020, 1, 1), load=D(2020, 2, 5)),  # nothing new
        customer(7, tier="Gold", load=D(2020, 3, 5)), customer(7, tier="Bronze", load=D(2020, 3, 5)),  # the greater row counts
        customer(5, reg=None, load=D(2020, 3, 5)),
        customer(7, load=D(2020, 4, 5)),  # back to the first tier: a version of its own
        customer(None), {**customer(8), "etl_load_date": None},
    ]
    root = _scratch()
    found = load_customer_exports(spark, table(spark, "stg_customers", exports), root)
    far = D(9999, 12, 31)
    assert _rows(found.select("customer_key", "customer_id", "loyalty_tier", "scd_start_date", "scd_end_date", "is_current")) == [
        (1, 3, "Silver", D(2020, 1, 5), far, 1),
        (2, 7, "Silver", D(2020, 1, 1), D(2020, 3, 5), 0),
        (3, 5, "Silver", D(2020, 3, 5), far, 1),
        (4, 7, "Gold", D(2020, 3, 5), D(2020, 4, 5), 0),
        (5, 7, "Silver", D(2020, 4, 5), far, 1),
    ]
    assert spark.read.parquet(f"{root}/unidentified_customers/load=*").count() == 2


def test_loads_singly_together_and_again(spark):
    staged = read_table(spark, sample("odd"), "stg_customers")
    together, singly = _scratch(), _scratch()
    expected = _rows(load_customer_exports(spark, staged, together))
    days = sorted(r[0] for r in staged.select("etl_load_date").distinct().collect() if r[0])
    # In a few steps, each with one export or several, the last ones again.
    cuts = [days[0], days[1], days[len(days) // 2], days[-1]]
    before = None
    for cut in cuts:
        step = staged.where(F.col("etl_load_date") <= F.lit(cut))
        load_customer_exports(spark, step if before is None else step.where(F.col("etl_load_date") >= F.lit(before)), singly)
        before = cut
    load_customer_exports(spark, staged, singly)
    assert _rows(customer_history(spark, singly)[0]) == expected
    bad = staged.where("src_customer_id is null or etl_load_date is null").count()
    for root in (together, singly):
        assert _rows(load_customer_exports(spark, staged, root)) == expected
        assert spark.read.parquet(f"{root}/unidentified_customers/load=*").count() == bad


def test_a_stopped_load_changes_nothing(spark):
    root = _scratch()
    first = table(spark, "stg_customers", [customer(1, load=D(2020, 1, 5))])
    load_customer_exports(spark, first, root)
    # Files without the mark of a finished write, as a stopped load leaves them.
    left = spark.read.parquet(f"{root}/dim_customer/load=*").withColumn("loyalty_tier", F.lit("lost"))
    left.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{root}/dim_customer/load=2020-02-05stopped")
    assert customer_history(spark, root)[1] == D(2020, 1, 5)
    second = table(spark, "stg_customers", [customer(1, tier="Gold", load=D(2020, 2, 5))])
    assert [r.loyalty_tier for r in load_customer_exports(spark, second, root).orderBy("customer_key").collect()] == ["Silver", "Gold"]


def test_no_exports(spark):
    root = _scratch()
    assert load_customer_exports(spark, table(spark, "stg_customers", []), root).count() == 0
    assert load_customer_exports(spark, table(spark, "stg_customers", [customer(None)]), root).count() == 0
