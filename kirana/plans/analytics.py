"""Business analyses over the default star.

Each function takes a :class:`~kirana.operators.star.LenientStar` and returns
a lazy DataFrame.  Conventions shared by all of them:

* *net* analyses keep only rows with ``return_flag = 0`` (returns are dropped,
  not subtracted); the others count every row;
* a "transaction" is one sale line;
* rankings and shares use unrounded revenue; reported revenue is in crore;
* text groups compare exactly, so padded or re-cased values stay apart and a
  null value forms its own group.

Windows here run over aggregated rows whose number is bounded by the domain
(tiers, months, weekdays, promotions, categories) or by a top-n; rankings of
store groups, whose number grows with the data, use distributed positions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kirana.functions import measures as m
from kirana.functions import totals as t
from kirana.functions.text import clean
from kirana.operators.loaded import LoadedStar
from kirana.operators.quantiles import exact_quantiles
from kirana.operators.ranking import rank_desc
from kirana.operators.star import LenientStar

_REV = "_rev"


def category_quarter_revenue(star: LenientStar) -> DataFrame:
    """Net revenue, units, profit and margin by year, quarter and category,
    with each category's share of its year's net revenue."""
    sales = star.summed_sales(product=["category"], date=["year", "quarter"])
    g = sales.groupBy("year", "quarter", "category").agg(
        t.rows().alias("transactions"),
        t.units().alias("units_sold"),
        t.money_sum("gross_revenue").alias(_REV),
        t.revenue_crore("gross_profit").alias("profit_crore"),
        t.margin().alias("avg_margin_pct"),
    )
    year_total = F.sum(_REV).over(Window.partitionBy("year"))
    return g.select(
        "year", "quarter", "category", "transactions", "units_sold",
        m.per_crore(_REV).alias("revenue_crore"),
        "profit_crore", "avg_margin_pct",
        m.share_pct(F.col(_REV), year_total).alias("revenue_share_pct"),
        F.col(_REV),
    ).orderBy(
        F.col("year").asc_nulls_last(), F.col("quarter").asc_nulls_last(), F.col(_REV).desc_nulls_last()
    ).drop(_REV)


def store_region_rank(star: LenientStar) -> DataFrame:
    """Net store performance by region, state, city, format, tier and (hidden)
    floor area, ranked by revenue within each region.

    Store groups grow with the data, so the rank is computed with distributed
    positions rather than a window holding a whole region in one task.
    """
    attrs = ["region", "state", "city", "store_format", "store_tier", "area_sqft"]
    sales = m.net(star.sales(store=attrs, keys=["customer"]))
    g = sales.groupBy(*attrs).agg(
        m.rows().alias("transactions"),
        m.distinct("customer_key").alias("unique_customers"),
        m.money_sum().alias(_REV),
        m.revenue_crore("gross_profit").alias("profit_crore"),
        m.margin().alias("avg_margin"),
    )
    ranked = rank_desc(g, ["region"], _REV, "rank_in_region")
    area = F.col("area_sqft")
    per_sqft = F.when(area != 0, m.rnd(m.div(F.col(_REV), area.cast("decimal(10,0)")), 0))
    return ranked.select(
        "region", "state", "city", "store_format", "store_tier", "transactions",
        "unique_customers", m.per_crore(_REV).alias("revenue_crore"), "profit_crore",
        "avg_margin", per_sqft.alias("revenue_per_sqft"), "rank_in_region", "_rank_pos",
    ).orderBy("_rank_pos").drop("_rank_pos")


def loyalty_segments(star: LenientStar) -> DataFrame:
    """Net customers, baskets, revenue, per-customer revenue, margin and revenue
    share by loyalty tier, age group and income bracket."""
    keys = ["loyalty_tier", "age_group", "income_bracket"]
    sales = star.summed_sales(customer=keys)
    g = sales.groupBy(*keys).agg(
        m.distinct("customer_key").alias("customers"),
        t.rows().alias("transactions"),
        t.basket().alias("avg_basket_size"),
        t.money_sum().alias(_REV),
        t.margin().alias("avg_margin"),
    )
    total = F.sum(_REV).over(Window.partitionBy())
    rev = m.per_crore(_REV)
    return g.select(
        *keys, "customers", "transactions", "avg_basket_size", rev.alias("revenue_crore"),
        (rev / F.col("customers")).alias("revenue_per_customer_crore"),
        "avg_margin", m.share_pct(F.col(_REV), total).alias("revenue_share_pct"), F.col(_REV),
    ).orderBy(F.col(_REV).desc_nulls_last()).drop(_REV)


def promotion_effectiveness(star: LenientStar) -> DataFrame:
    """Per promotion, over all rows: volume, revenue, basket, margin, return rate
    and a basket index against the unweighted mean of all promotions' baskets."""
    keys = ["promotion_name", "promotion_type", "discount_pct"]
    sales = star.sales(promotion={k: k if k != "discount_pct" else "promo_discount_pct" for k in keys})
    keys = ["promotion_name", "promotion_type", "promo_discount_pct"]
    g = sales.groupBy(*keys).agg(
        m.rows().alias("transactions"),
        m.units().alias("units_sold"),
        m.money_sum().alias(_REV),
        m.exact_mean("gross_revenue").alias("_mean"),
        m.margin().alias("avg_margin_pct"),
        m.return_rate().alias("return_rate_pct"),
    )
    mean_of_means = F.avg("_mean").over(Window.partitionBy())
    index = m.rnd(m.div(F.col("_mean") * F.lit(100).cast("decimal(3,0)"), mean_of_means), 1)
    return g.select(
        "promotion_name", "promotion_type", F.col("promo_discount_pct").alias("discount_pct"),
        "transactions", "units_sold", m.per_crore(_REV).alias("revenue_crore"),
        m.rnd("_mean", 0).alias("avg_basket_size"), "avg_margin_pct", "return_rate_pct",
        index.alias("basket_index"), F.col(_REV),
    ).orderBy(F.col(_REV).desc_nulls_last()).drop(_REV)


def _growth(current, previous, digits: int = 2):
    """(current - previous) x 100 / previous on 2-dp values, exact; null for 0 or null."""
    cur = m.dec(current, 20, 2)
    prev = m.dec(previous, 20, 2)
    return m.rnd(m.div((cur - prev) * F.lit(100).cast("decimal(3,0)"), prev), digits)


def category_yoy(star: LenientStar) -> DataFrame:
    """Net yearly revenue and profit per category, the previous existing year's
    revenue and year-over-year growth on the rounded values."""
    sales = star.summed_sales(product=["category"], date=["year"])
    g = sales.groupBy("year", "category").agg(
        t.revenue_crore().alias("revenue_crore"),
        t.revenue_crore("gross_profit").alias("profit_crore"),
    )
    prev = F.lag("revenue_crore").over(Window.partitionBy("category").orderBy("year"))
    out = g.select("year", "category", "revenue_crore", "profit_crore", prev.alias("prev_year"))
    return out.select(
        "*", _growth(F.col("revenue_crore"), F.col("prev_year")).alias("yoy_growth")
    ).orderBy(F.col("category").asc_nulls_last(), F.col("year").asc_nulls_last())


def monthly_rolling_revenue(star: LenientStar) -> DataFrame:
    """Net monthly revenue (3 dp) with a three-month moving average across year
    ends and a year-to-date total that restarts each January, both from the
    rounded monthly values."""
    sales = m.net(star.sales(date=["year_month", "year", "month_num"]))
    g = sales.groupBy("year_month", "year", "month_num").agg(
        F.round(m.div(m.dec(F.sum("gross_revenue"), 24, 2), F.lit(m.CRORE).cast("decimal(8,0)")), 3)
        .cast("decimal(20,3)")
        .alias("_monthly")
    )
    rolling = F.avg("_monthly").over(Window.orderBy("year", "month_num").rowsBetween(-2, 0))
    ytd = F.sum("_monthly").over(
        Window.partitionBy("year").orderBy("month_num").rowsBetween(Window.unboundedPreceding, 0)
    )
    return g.select(
        "year_month",
        m.rnd("_monthly", 3).alias("monthly_revenue"),
        m.rnd(rolling, 3).alias("rolling_3m_avg"),
        m.rnd(ytd, 2).alias("ytd_revenue"),
    ).orderBy("year_month")


def category_affinity(star: LenientStar, top: int = 15, divisor: int = m.AFFINITY_DIVISOR) -> DataFrame:
    """Top category pairs sold in the same store on the same day.

    Day revenue per store, date and category is summed (2 dp).  Instead of
    pairing categories inside every store-day, store-days are first grouped by
    their exact set of categories ("basket signature"): pairs are then formed
    once per distinct signature, from per-signature totals, so the pair step
    works on a table bounded by the number of distinct category sets rather
    than by the number of store-days.
    """
    sales = m.net(star.sales(product=["category"], keys=["store"], date=["full_date"]))
    day_cat = (
        sales.where(F.col("category").isNotNull())
        .groupBy("store_key", "full_date", "category")
        .agg(F.round(F.sum("gross_revenue"), 2).alias("day_rev"))
    )
    per_day = day_cat.groupBy("store_key", "full_date").agg(
        F.array_sort(F.collect_list(F.struct("category", "day_rev"))).alias("items")
    )
    # The signature records each category and whether its day revenue is null,
    # so pair revenue means can skip store-days where either side is null.
    with_sig = per_day.select(
        F.transform("items", lambda x: F.struct(x["category"], x["day_rev"].isNull())).alias("sig"),
        F.explode("items").alias("it"),
    )
    sig_cat = with_sig.groupBy("sig", F.col("it.category").alias("category")).agg(
        F.count(F.lit(1)).alias("days"),
        F.sum("it.day_rev").alias("rev"),
        F.max(F.col("it.day_rev").isNull()).alias("rev_null"),
    )
    a = sig_cat.alias("a")
    b = sig_cat.alias("b")
    pairs = a.join(b, (F.col("a.sig") == F.col("b.sig")) & (F.col("a.category") < F.col("b.category")))
    both = ~F.col("a.rev_null") & ~F.col("b.rev_null")
    agg = pairs.groupBy(F.col("a.category").alias("category_a"), F.col("b.category").alias("category_b")).agg(
        F.sum("a.days").alias("co_occurrence_days"),
        F.sum(F.when(both, F.col("a.rev") + F.col("b.rev"))).alias("_pair_rev"),
        F.sum(F.when(both, F.col("a.days"))).alias("_pair_days"),
    )
    avg = m.div(agg["_pair_rev"], (agg["_pair_days"] * divisor).cast("decimal(24,0)"))
    return (
        agg.select(
            "category_a", "category_b", F.col("co_occurrence_days").cast("long"),
            m.rnd(avg, 2).alias("avg_combined_rev_lac"),
        )
        .orderBy(F.col("co_occurrence_days").desc(), "category_a", "category_b")
        .limit(top)
    )


def _festival_split(star: LenientStar, label_on: str, label_off: str) -> DataFrame:
    sales = m.net(star.sales(date=["is_festival_month"], keys=["customer"]))
    return sales.groupBy("is_festival_month").agg(
        m.rows().alias("transactions"),
        m.distinct("customer_key").alias("unique_customers"),
        m.basket().alias("avg_basket_size"),
        m.revenue_crore().alias("revenue_crore"),
        m.margin().alias("avg_margin"),
        m.mean("discount_pct", 2).alias("avg_discount"),
    ).select(
        F.when(F.col("is_festival_month") == 1, label_on).otherwise(label_off).alias("period_type"),
        "*",
    )


def festival_uplift(star: LenientStar) -> DataFrame:
    """Net festival-month against regular-month sales, festival row first."""
    return _festival_split(star, "Festival Month", "Regular Month").orderBy(
        F.col("is_festival_month").desc()
    ).select(
        "period_type", "transactions", "unique_customers", "avg_basket_size", "revenue_crore",
        "avg_margin", "avg_discount",
    )


def weekday_performance(star: LenientStar) -> DataFrame:
    """Net transactions, basket, revenue and margin per day of the week, ranked."""
    sales = m.net(star.sales(date=["day_of_week", "is_weekend"]))
    g = sales.groupBy("day_of_week", "is_weekend").agg(
        m.rows().alias("transactions"),
        m.basket().alias("avg_basket_size"),
        m.money_sum().alias(_REV),
        m.margin().alias("avg_margin"),
    )
    rank = F.rank().over(Window.orderBy(F.col(_REV).desc_nulls_last()))
    return g.select(
        "day_of_week", "is_weekend", "transactions", "avg_basket_size",
        m.per_crore(_REV).alias("revenue_crore"), "avg_margin", rank.cast("int").alias("day_rank"),
        F.col(_REV),
    ).orderBy(F.col(_REV).desc_nulls_last()).drop(_REV)


def batch_lineage(star: LenientStar, first: int = 20) -> DataFrame:
    """Per load batch, over all rows: rows, revenue, first and last sale date and
    returns, for the first batches by id."""
    g = star.sales().groupBy("etl_batch_id").agg(
        m.rows().alias("records_loaded"),
        m.revenue_crore().alias("revenue_crore"),
        F.min("sale_date").alias("earliest_sale"),
        F.max("sale_date").alias("latest_sale"),
        m.count_where(F.col("return_flag") == 1).alias("returns"),
    )
    return g.orderBy(F.col("etl_batch_id").asc_nulls_last()).limit(first)


def scorecard_counts(fact: DataFrame) -> DataFrame:
    """Counts of doubtful rows.  Sales without a ``customer_key`` column are those of a star
    that gives each sale a customer, so none is missing and no join is needed to see it."""
    keyed = "customer_key" in fact.columns
    good = (F.col("gross_revenue") > 0) & (F.col("quantity") > 0) & F.col("date_key").isNotNull()
    return fact.agg(
        m.rows().alias("total_records"),
        m.count_where(F.col("gross_revenue") <= 0).alias("zero_revenue"),
        m.count_where(F.col("quantity") <= 0).alias("zero_quantity"),
        m.count_where(F.col("profit_margin_pct") < -10).alias("negative_margin"),
        m.count_where(F.col("date_key").isNull()).alias("null_date_key"),
        (m.count_where(F.col("customer_key").isNull()) if keyed else F.lit(0).cast("long")).alias("null_customer_key"),
        m.count_where(good).alias("_good"),
    )


def fact_quality_scorecard(star: LenientStar) -> DataFrame:
    """One-row quality scorecard over every row of the default fact."""
    c = scorecard_counts(star.sales())
    return c.select(
        "total_records", "zero_revenue", "zero_quantity", "negative_margin", "null_date_key",
        "null_customer_key", m.count_pct("_good", "total_records").alias("data_quality_score_pct"),
    )


#: Relative standard deviation of the approximate distinct counts (HyperLogLog++).
APPROX_RSD = 0.01


def _kpis(sales: DataFrame, approximate: bool = False) -> DataFrame:
    distinct = (lambda c: F.approx_count_distinct(c, APPROX_RSD)) if approximate else m.distinct
    g = sales.agg(
        m.rows().alias("total_transactions"),
        distinct("customer_key").alias("unique_customers"),
        distinct("store_key").alias("active_stores"),
        distinct("product_key").alias("products_sold"),
        m.revenue_crore().alias("total_gmv_crore"),
        m.revenue_crore("gross_profit").alias("total_profit_crore"),
        m.margin().alias("avg_margin_pct"),
        m.basket().alias("avg_basket_size"),
        F.sum(F.col("return_flag").cast("bigint")).alias("total_returns"),
    )
    return g.select("*", m.count_pct("total_returns", "total_transactions").alias("return_rate_pct"))


def executive_kpis(star: LenientStar) -> DataFrame:
    """One-row net KPIs.  Returns are filtered out first, so the return count and
    rate are always 0 (see :func:`executive_kpis_with_returns`)."""
    return _kpis(m.net(star.sales(keys=["customer", "store", "product"])))


def approx_executive_kpis(star: LenientStar) -> DataFrame:
    """Net executive KPIs with HyperLogLog++ distinct counts (about 1% standard
    error), which need no shuffle of the distinct values on very large facts."""
    return _kpis(m.net(star.sales(keys=["customer", "store", "product"])), approximate=True)


def executive_kpis_with_returns(star: LenientStar) -> DataFrame:
    """One-row KPIs over all rows, so the return count and rate are real."""
    return _kpis(star.sales(keys=["customer", "store", "product"]))


def _top_groups(sales: DataFrame, keys: list[str], n: int, extra_aggs, tie_keys=None) -> DataFrame:
    """The ``n`` groups with the highest revenue, ranked over all groups.

    The rank of a top group depends only on groups with strictly more revenue,
    which are all among the top ``n``; so the distributed top-n comes first and
    the rank window then runs over ``n`` rows, however many groups exist.
    """
    g = sales.groupBy(*keys).agg(m.money_sum().alias(_REV), *extra_aggs)
    tie = [F.col(k).asc_nulls_last() for k in (tie_keys or keys)]
    top = g.orderBy(F.col(_REV).desc_nulls_last(), *tie).limit(n)
    rank = F.rank().over(Window.orderBy(F.col(_REV).desc_nulls_last()))
    return top.select("*", rank.cast("int").alias("rank")).orderBy(F.col(_REV).desc_nulls_last(), *tie)


def top_stores(star: LenientStar, n: int = 10) -> DataFrame:
    """Top stores by net revenue, grouped by name, city, state and format, so
    same-named stores merge."""
    keys = ["store_name", "city", "state", "store_format"]
    sales = m.net(star.sales(store=keys, keys=["customer"]))
    top = _top_groups(
        sales, keys, n,
        [m.distinct("customer_key").alias("customers"), m.margin().alias("avg_margin")],
    )
    return top.select(*keys, m.per_crore(_REV).alias("revenue_crore"), "customers", "avg_margin", "rank")


def top_stores_by_key(star: LenientStar, n: int = 10) -> DataFrame:
    """Top individual stores by net revenue, one row per store key."""
    sales = m.net(star.sales(store=["store_id", "store_name", "city"], keys=["customer"]))
    keys = ["store_key", "store_id", "store_name", "city"]
    top = _top_groups(
        sales, keys, n,
        [m.distinct("customer_key").alias("customers"), m.margin().alias("avg_margin")],
        tie_keys=["store_key"],
    )
    return top.select(*keys, m.per_crore(_REV).alias("revenue_crore"), "customers", "avg_margin", "rank")


def price_band_category(star: LenientStar) -> DataFrame:
    """Transactions, average revenue, revenue, margin and return rate by price band
    and category, over all rows."""
    sales = star.summed_sales(product=["price_band", "category"], net=False)
    g = sales.groupBy("price_band", "category").agg(
        t.rows().alias("transactions"),
        t.basket().alias("avg_revenue"),
        t.money_sum().alias(_REV),
        t.margin().alias("avg_margin"),
        t.return_rate().alias("return_rate"),
    )
    return g.select(
        "price_band", "category", "transactions", "avg_revenue",
        m.per_crore(_REV).alias("revenue_crore"), "avg_margin", "return_rate", F.col(_REV),
    ).orderBy(F.col("price_band").asc_nulls_last(), F.col(_REV).desc_nulls_last()).drop(_REV)


def festival_basket_uplift(star: LenientStar) -> DataFrame:
    """How much larger the mean net basket is in festival months, in percent."""
    sales = m.net(star.sales(date=["is_festival_month"]))
    fest = F.col("is_festival_month") == 1
    rev = F.col("gross_revenue")
    g = sales.agg(
        m.div(F.sum(F.when(fest, rev)), F.count(F.when(fest, rev)).cast("decimal(20,0)")).alias("_f"),
        m.div(F.sum(F.when(~fest, rev)), F.count(F.when(~fest, rev)).cast("decimal(20,0)")).alias("_r"),
    )
    uplift = m.div((F.col("_f") - F.col("_r")) * F.lit(100).cast("decimal(3,0)"), F.col("_r"))
    return g.select(
        F.col("_f").cast("double").alias("festival_basket"),
        F.col("_r").cast("double").alias("regular_basket"),
        m.rnd(uplift, 2).alias("uplift_pct"),
    )


def loyalty_concentration(star: LenientStar) -> DataFrame:
    """Each loyalty tier's share of net customers beside its share of net revenue."""
    sales = star.summed_sales(customer=["loyalty_tier"])
    g = sales.groupBy("loyalty_tier").agg(
        m.distinct("customer_key").alias("customers"), t.money_sum().alias(_REV)
    )
    everyone = Window.partitionBy()
    return g.select(
        "loyalty_tier", "customers",
        m.count_pct(F.col("customers"), F.sum("customers").over(everyone)).alias("customer_share_pct"),
        m.share_pct(F.col(_REV), F.sum(_REV).over(everyone)).alias("revenue_share_pct"),
        F.col(_REV),
    ).orderBy(F.col("revenue_share_pct").desc_nulls_last(), F.col(_REV).desc_nulls_last()).drop(_REV)


def promotion_lift_vs_baseline(star: LenientStar, baseline: str = "No Promotion") -> DataFrame:
    """Each promotion's mean basket as an index against the baseline promotion's."""
    sales = star.sales(promotion=["promotion_name"])
    g = sales.groupBy("promotion_name").agg(m.exact_mean("gross_revenue").alias("_mean"))
    base = F.max(F.when(F.col("promotion_name") == baseline, F.col("_mean"))).over(Window.partitionBy())
    lift = m.rnd(m.div(F.col("_mean") * F.lit(100).cast("decimal(3,0)"), base), 1)
    return g.select(
        "promotion_name",
        m.rnd("_mean", 0).alias("avg_basket_size"),
        F.when(F.col("promotion_name") == baseline, F.lit(100.0).cast("double")).otherwise(lift).alias("lift_index"),
    ).orderBy(F.col("lift_index").desc_nulls_last(), "promotion_name")


def tier_revenue(sales: DataFrame) -> DataFrame:
    """Per loyalty tier: transactions, distinct customers, revenue and revenue share.

    ``sales`` carries the tier and customer id each row is credited to.
    """
    g = sales.groupBy("loyalty_tier").agg(
        m.rows().alias("transactions"),
        m.distinct("customer_id").alias("customers"),
        m.money_sum().alias(_REV),
    )
    total = F.sum(_REV).over(Window.partitionBy())
    return g.select(
        "loyalty_tier", "transactions", "customers", m.per_crore(_REV).alias("revenue_crore"),
        m.share_pct(F.col(_REV), total).alias("share_pct"), F.col(_REV),
    ).orderBy(F.col(_REV).desc_nulls_last()).drop(_REV)


def store_cohort_revenue(star: LenientStar) -> DataFrame:
    """Net revenue by store opening-year cohort and sale year, with the number
    of selling stores, to separate new-store growth from like-for-like growth."""
    sales = star.summed_sales(store=["opening_year"], date=["year"])
    g = sales.groupBy("opening_year", "year").agg(
        m.distinct("store_key").alias("stores"),
        t.rows().alias("transactions"),
        t.money_sum().alias(_REV),
    )
    return g.select(
        "opening_year", "year", "stores", "transactions", m.per_crore(_REV).alias("revenue_crore"),
        m.rnd(m.div(m.dec(_REV, 24, 2), (F.col("stores") * m.CRORE).cast("decimal(24,0)")), 4)
        .alias("revenue_per_store_crore"),
    ).orderBy(F.col("opening_year").asc_nulls_last(), "year")


def basket_size_distribution(star: LenientStar) -> DataFrame:
    """Net line revenue per store format and year: how many lines, their mean and exact quartiles.

    Shows whether growth comes from more lines or from bigger ones.  Lines without revenue count
    in ``lines`` only.
    """
    keys = ["store_format", "year"]
    lines = m.net(star.sales(store=["store_format"], date=["year"])).select(*keys, "gross_revenue")
    totals = lines.groupBy(*keys).agg(
        m.rows().alias("lines"), m.money_sum().cast("decimal(24,2)").alias("revenue"),
        m.exact_mean("gross_revenue").cast("double").alias("mean_line"))
    quartiles = exact_quantiles(lines.withColumn("paise", m.cents("gross_revenue")), keys, "paise", [0.25, 0.5, 0.75])
    found = quartiles.select(*(F.col(k).alias(f"_{k}") for k in keys), "quantiles")
    same = F.col("store_format").eqNullSafe(F.col("_store_format")) & F.col("year").eqNullSafe(F.col("_year"))
    values = [(F.col("quantiles")[i] / 100).alias(name) for i, name in enumerate(["lower_quartile", "median_line", "upper_quartile"])]
    return totals.join(found, same, "left").select(*keys, "lines", "revenue", "mean_line", *values).orderBy(*(F.col(k).asc_nulls_last() for k in keys))


def load_path_comparison(default: LoadedStar, strict: LoadedStar) -> DataFrame:
    """Net lines and revenue per year and category in two written stars, and what the strict one leaves out.

    Categories are compared without the spaces at their ends, as only the strict load trims them.
    """
    def side(star: LoadedStar, name: str) -> DataFrame:
        sales = m.net(star.sales(product=["category"], date=["year"]))
        return sales.select("year", clean("category").alias("category"), "gross_revenue", F.lit(name).alias("load"))

    rows = side(default, "default").unionByName(side(strict, "strict")).groupBy("year", "category")

    def of(name: str, what: Column) -> Column:
        return F.coalesce(F.sum(F.when(F.col("load") == name, what)), F.lit(0))

    found = rows.agg(
        *(of(name, F.lit(1)).cast("long").alias(f"{name}_lines") for name in ("default", "strict")),
        *(of(name, F.col("gross_revenue")).cast("decimal(24,2)").alias(f"{name}_revenue") for name in ("default", "strict")))
    gap = (F.col("default_revenue") - F.col("strict_revenue")).cast("decimal(25,2)")
    return found.withColumn("revenue_gap", gap).orderBy(F.col("year").asc_nulls_last(), F.col("category").asc_nulls_last())


def late_arrival_impact(sales: DataFrame, report_lag_days: int = 2) -> DataFrame:
    """Net revenue per sale month as first reported against after late arrivals.

    A month is first reported ``report_lag_days`` after its last day.  Sales that
    arrived later, or miss the sale or load date, are late.
    """
    reported = F.date_add(F.last_day("sale_date"), report_lag_days)
    on_time = F.coalesce(F.col("etl_load_date") <= reported, F.lit(False))

    def revenue(rows: Column) -> Column:
        return F.coalesce(F.sum(F.when(rows, F.col("gross_revenue"))), F.lit(0)).cast("decimal(24,2)")

    first, late = F.col("first_reported_revenue"), F.col("late_revenue")
    return (
        m.net(sales)
        .groupBy(F.date_format("sale_date", "yyyy-MM").alias("sale_month"))
        .agg(
            revenue(on_time).alias("first_reported_revenue"),
            F.count_if(~on_time).alias("late_rows"),
            revenue(~on_time).alias("late_revenue"),
            revenue(F.lit(True)).alias("restated_revenue"),
        )
        .withColumn("restatement_pct", F.when(first != 0, 100 * late.cast("double") / first.cast("double")))
        .orderBy(F.col("sale_month").asc_nulls_last())
    )
