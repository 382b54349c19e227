"""Filters, joins, subqueries and aggregates over customers, suppliers, parts and orders."""

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    concat,
    count,
    desc,
    explode,
    greatest,
    lit,
    try_divide,
    when,
    zeroifnull,
)

from gleanery.functions.numbers import finite_or_null, nan_to_null
from gleanery.functions.text import ilike_ascii
from gleanery.functions.times import format_year_month
from gleanery.operators.joins import (
    compare_with_set,
    skew_safe_full_join,
    join_aggregated,
)
from gleanery.operators.ordered import with_global_row_number
from gleanery.operators.ranking import top_n
from gleanery.operators.relational import tag_rows
from gleanery.plans.sql_parts import not_nan_sql
from gleanery.sources.scratch import materialize
from gleanery.sources.tables import read_table


def order_filter_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orders matching each of six comparison, range, list, pattern and null filters."""
    price = nan_to_null(col("o_totalprice"))
    order_date = col("o_orderdate").cast("date")
    status = col("o_orderstatus")
    priority = col("o_orderpriority")
    filters = {
        "large": price >= 490_000,
        "july": order_date.between(date(1996, 7, 1), date(1996, 7, 31)),
        "urgent_open": ilike_ascii(priority, "_-urg%") & ~(status == "F"),
        "listed": status.isin("O", "P") & price.between(10_000, 20_000),
        "small_mid": priority.between("2-HIGH", "3-MEDIUM") & (price < 5_000),
        "incomplete": col("o_custkey").isNull() | price.isNull() | order_date.isNull(),
    }
    return tag_rows(
        read_table(spark, data_dir, "orders"), "filter_name", filters
    ).select(
        "filter_name",
        col("o_orderkey").alias("order_id"),
        col("o_custkey").alias("customer_id"),
    )


ORDER_FILTER_REPORT_SQL = f"""
WITH o AS (
    SELECT o_orderkey AS order_id, o_custkey AS customer_id, o_orderstatus AS status,
           o_orderpriority AS priority, o_orderdate::DATE AS day,
           {not_nan_sql("o_totalprice")} AS price
    FROM orders
)
SELECT 'large' AS filter_name, order_id, customer_id FROM o WHERE price >= 490000
UNION ALL SELECT 'july', order_id, customer_id FROM o
    WHERE day BETWEEN '1996-07-01' AND '1996-07-31'
UNION ALL SELECT 'urgent_open', order_id, customer_id FROM o
    WHERE priority ILIKE '_-urg%' AND NOT status = 'F'
UNION ALL SELECT 'listed', order_id, customer_id FROM o
    WHERE status IN ('O', 'P') AND price BETWEEN 10000 AND 20000
UNION ALL SELECT 'small_mid', order_id, customer_id FROM o
    WHERE priority BETWEEN '2-HIGH' AND '3-MEDIUM' AND price < 5000
UNION ALL SELECT 'incomplete', order_id, customer_id FROM o
    WHERE customer_id IS NULL OR price IS NULL OR day IS NULL
"""


def order_head_tail_top(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five, last five and three most expensive orders without a global sort."""
    orders = read_table(spark, data_dir, "orders").select("o_orderkey", "o_totalprice")
    previews = {
        "head": top_n(orders, 5, ["o_orderkey"]),
        "tail": top_n(orders.orderBy(desc("o_orderkey")).limit(5), 5, ["o_orderkey"]),
        "top": top_n(orders.dropna(), 3, [desc("o_totalprice"), "o_orderkey"]),
    }
    return _union_with_labels("view_name", previews).select(
        "view_name", "pos", *orders.columns
    )


ORDER_HEAD_TAIL_TOP_SQL = """
SELECT 'head' AS view_name, (row_number() OVER (ORDER BY o_orderkey))::INT AS pos,
       o_orderkey, o_totalprice
FROM orders QUALIFY pos <= 5
UNION ALL
SELECT 'tail', (row_number() OVER (ORDER BY o_orderkey))::INT, o_orderkey, o_totalprice
FROM (FROM orders ORDER BY o_orderkey DESC LIMIT 5)
UNION ALL
SELECT 'top', (row_number() OVER (ORDER BY o_totalprice DESC, o_orderkey))::INT AS pos,
       o_orderkey, o_totalprice
FROM orders WHERE NOT isnan(o_totalprice) QUALIFY pos <= 3
"""


def customer_sorted_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build customer address labels, ranked by segment (nation if null), then name descending."""
    customers, nations = (
        read_table(spark, data_dir, name) for name in ("customer", "nation")
    )
    separator = lit(", ")
    entries = customers.join(
        nations, col("c_nationkey") == col("n_nationkey"), "left"
    ).select(
        "c_custkey",
        "c_name",
        concat("c_name", separator, "c_mktsegment", separator, "n_name").alias("label"),
        coalesce("c_mktsegment", "n_name").alias("sort_key"),
    )
    sort_cols = ["sort_key", "c_name", "c_custkey"]
    return with_global_row_number(
        entries, "pos", sort_cols, descending=["c_name"]
    ).drop("c_name")


CUSTOMER_SORTED_DIRECTORY_SQL = """
SELECT c_custkey, c_name || ', ' || c_mktsegment || ', ' || n_name AS label,
       coalesce(c_mktsegment, n_name) AS sort_key,
       row_number() OVER (ORDER BY sort_key NULLS FIRST, c_name DESC NULLS LAST, c_custkey) AS pos
FROM customer LEFT JOIN nation ON c_nationkey = n_nationkey
"""


def quantity_band_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate line item net amounts by quantity band, always including an ``all`` total row."""
    quantity, price, discount = (
        nan_to_null(col(name))
        for name in ("l_quantity", "l_extendedprice", "l_discount")
    )
    band = (
        when(quantity > 30, "over_30")
        .when(quantity == 30, "exactly_30")
        .otherwise("under_30")
    )
    net_amount = price * (1 - zeroifnull(discount))
    band_totals = (
        read_table(spark, data_dir, "lineitem")
        .groupBy(band.alias("band"))
        .agg(
            count("*").alias("line_count"),
            count(net_amount).alias("net_count"),
            F.min(net_amount).alias("min_net"),
            F.max(net_amount).alias("max_net"),
            F.sum(net_amount).alias("sum_net"),
            F.sum(quantity).alias("sum_quantity"),
        )
    )
    return (
        band_totals.withColumn("band", explode(array("band", lit("all"))))
        .unionByName(
            spark.sql("SELECT 'all' AS band, 0L AS line_count"),
            allowMissingColumns=True,
        )
        .groupBy("band")
        .agg(
            F.sum("line_count").alias("line_count"),
            F.min("min_net").alias("min_net"),
            F.max("max_net").alias("max_net"),
            F.sum("sum_net").alias("sum_net"),
            try_divide(F.sum("sum_net"), F.sum("net_count")).alias("mean_net"),
            F.sum("sum_quantity").alias("sum_quantity"),
        )
        .withColumn("net_per_unit", try_divide("sum_net", "sum_quantity"))
    )


QUANTITY_BAND_TOTALS_SQL = f"""
WITH lines AS (
    SELECT {not_nan_sql("l_quantity")} AS quantity,
           {not_nan_sql("l_extendedprice")} * (1 - coalesce({not_nan_sql("l_discount")}, 0)) AS net,
           CASE WHEN quantity > 30 THEN 'over_30' WHEN quantity = 30 THEN 'exactly_30'
                ELSE 'under_30' END AS name
    FROM lineitem
)
SELECT coalesce(name, 'all') AS band, count(*) AS line_count, min(net) AS min_net,
       max(net) AS max_net, sum(net) AS sum_net, avg(net) AS mean_net,
       sum(quantity) AS sum_quantity, sum(net) / nullif(sum(quantity), 0) AS net_per_unit
FROM lines GROUP BY ROLLUP (name)
"""


def brand_revenue_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute list-price revenue for brands with over five line items, ranked by line count."""
    # Pre-aggregate to one row per part so that best-selling parts do not skew the join.
    part_sales = (
        read_table(spark, data_dir, "lineitem")
        .groupBy(col("l_partkey").alias("p_partkey"))
        .agg(
            count("*").alias("lines"),
            F.sum(nan_to_null(col("l_quantity"))).alias("units"),
        )
    )
    revenue = nan_to_null(col("p_retailprice")) * col("units")
    brands = (
        part_sales.join(read_table(spark, data_dir, "part"), "p_partkey", "left")
        .groupBy(col("p_brand").alias("brand"))
        .agg(F.sum("lines").alias("line_count"), F.sum(revenue).alias("revenue"))
        .filter(col("line_count") > 5)
    )
    ranked = with_global_row_number(
        materialize(brands), "pos", ["line_count", "brand"], ["line_count"]
    )
    return ranked.withColumn("pos", col("pos").cast("int"))


BRAND_REVENUE_REPORT_SQL = f"""
SELECT p_brand AS brand, count(*) AS line_count,
       sum({not_nan_sql("p_retailprice")} * {not_nan_sql("l_quantity")}) AS revenue,
       (row_number() OVER (ORDER BY line_count DESC, brand NULLS FIRST))::INT AS pos
FROM lineitem LEFT JOIN part ON l_partkey = p_partkey
GROUP BY brand HAVING line_count > 5
"""


def customer_order_joins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join BUILDING customers to urgent orders, deriving four join types from one full join."""
    customers = read_table(spark, data_dir, "customer").filter(
        col("c_mktsegment") == "BUILDING"
    )
    joined = skew_safe_full_join(
        customers, "c_custkey", _read_urgent_orders(spark, data_dir), "o_custkey"
    )
    has_left = col("c_custkey").isNotNull()
    has_right = col("o_orderkey").isNotNull()
    join_types = {
        "inner": has_left & has_right,
        "left": has_left,
        "right": has_right,
        "full": lit(True),
    }
    projected = joined.select("c_custkey", "o_orderkey", "c_name", "o_orderdate")
    return tag_rows(projected, "join_type", join_types)


CUSTOMER_ORDER_JOINS_SQL = """
WITH c AS (SELECT c_custkey, c_name FROM customer WHERE c_mktsegment = 'BUILDING'),
     o AS (FROM orders WHERE o_orderpriority = '1-URGENT')
SELECT join_type, c_custkey, o_orderkey, c_name, o_orderdate FROM (
    SELECT 'inner' AS join_type, * FROM c JOIN o ON c_custkey = o_custkey
    UNION ALL SELECT 'left', * FROM c LEFT JOIN o ON c_custkey = o_custkey
    UNION ALL SELECT 'right', * FROM c RIGHT JOIN o ON c_custkey = o_custkey
    UNION ALL SELECT 'full', * FROM c FULL JOIN o ON c_custkey = o_custkey
)
"""


def same_customer_order_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders that share a customer and month with other orders, and count those others.

    Two orders are in the same group if and only if they have the same ``first_order``. This gives
    the same information as a self-join, with one row per order instead of one per pair.
    """
    month = format_year_month(col("o_orderdate").cast("date")).alias("month")
    orders = read_table(spark, data_dir, "orders").select(
        "o_orderkey", "o_custkey", month
    )
    groups = orders.groupBy("o_custkey", "month").agg(
        F.min("o_orderkey").alias("first_order"), (count("*") - 1).alias("other_orders")
    )
    joined = join_aggregated(
        orders, groups.filter(col("other_orders") > 0), ["o_custkey", "month"]
    )
    return joined.select(*orders.columns, "first_order", "other_orders")


SAME_CUSTOMER_ORDER_GROUPS_SQL = """
SELECT o_orderkey, o_custkey, strftime(o_orderdate, '%Y-%m') AS month,
       min(o_orderkey) OVER together AS first_order, count(*) OVER together - 1 AS other_orders
FROM orders WHERE o_custkey IS NOT NULL AND o_orderdate IS NOT NULL
WINDOW together AS (PARTITION BY o_custkey, month) QUALIFY other_orders > 0
"""


def customer_order_membership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers with and without urgent orders using IN, NOT EXISTS and null-aware NOT IN."""
    customers = read_table(spark, data_dir, "customer")
    urgent_keys = _read_urgent_orders(spark, data_dir).select("o_custkey")
    has_match = col("equals_any")
    predicates = {
        "in": has_match,
        "not_exists": ~has_match.eqNullSafe(True),
        "not_in": ~has_match,
    }
    tagged = tag_rows(
        compare_with_set(customers, "c_custkey", urgent_keys), "test_name", predicates
    )
    return tagged.select("test_name", "c_custkey", "c_name")


CUSTOMER_ORDER_MEMBERSHIP_SQL = """
WITH urgent AS (SELECT o_custkey FROM orders WHERE o_orderpriority = '1-URGENT')
SELECT 'in' AS test_name, c_custkey, c_name FROM customer WHERE c_custkey IN (FROM urgent)
UNION ALL SELECT 'not_in', c_custkey, c_name FROM customer WHERE c_custkey NOT IN (FROM urgent)
UNION ALL SELECT 'not_exists', c_custkey, c_name FROM customer
    WHERE NOT EXISTS (FROM urgent WHERE o_custkey = c_custkey)
"""


def suppliers_with_cheap_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return suppliers that have at least one line item with an extended price below 1,000."""
    cheap_items = read_table(spark, data_dir, "lineitem").filter(
        col("l_extendedprice") < 1_000
    )
    supplier_keys = cheap_items.select(col("l_suppkey").alias("s_suppkey")).distinct()
    suppliers = read_table(spark, data_dir, "supplier").select("s_suppkey", "s_name")
    return suppliers.join(supplier_keys, "s_suppkey", "left_semi")


SUPPLIERS_WITH_CHEAP_LINES_SQL = """
SELECT s_suppkey, s_name FROM supplier
WHERE EXISTS (FROM lineitem WHERE l_suppkey = s_suppkey AND l_extendedprice < 1000)
"""


def orders_above_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders priced above the mean of all finite prices."""
    orders = read_table(spark, data_dir, "orders").select("o_orderkey", "o_totalprice")
    price = finite_or_null(col("o_totalprice"))
    # Clamp to the minimum: floating-point error can put the mean of equal prices just below them.
    mean_price = orders.agg(greatest(avg(price), F.min(price))).scalar()
    return orders.withColumn("mean_price", mean_price).filter(price > col("mean_price"))


ORDERS_ABOVE_AVERAGE_SQL = """
SELECT o_orderkey, o_totalprice, avg(o_totalprice) OVER () AS mean_price
FROM orders WHERE isfinite(o_totalprice) QUALIFY o_totalprice > mean_price
"""


def part_any_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate ``= ANY`` and ``= ALL`` for each part key against two subsets of line items."""
    parts = read_table(spark, data_dir, "part").select("p_partkey")
    line_items = read_table(spark, data_dir, "lineitem")
    quantity = nan_to_null(col("l_quantity"))
    filters = {"quantity_10": quantity == 10, "over_1000": quantity > 1_000}
    comparisons = {
        name: compare_with_set(
            parts, "p_partkey", line_items.filter(condition).select("l_partkey")
        )
        for name, condition in filters.items()
    }
    return _union_with_labels("set_name", comparisons)


PART_ANY_ALL_SQL = """
WITH ten AS (SELECT l_partkey FROM lineitem WHERE l_quantity = 10),
     many AS (SELECT l_partkey FROM lineitem WHERE l_quantity > 1000 AND NOT isnan(l_quantity))
SELECT 'quantity_10' AS set_name, p_partkey, p_partkey = ANY (FROM ten) AS equals_any,
       p_partkey = ALL (FROM ten) AS equals_all
FROM part
UNION ALL
SELECT 'over_1000', p_partkey, p_partkey = ANY (FROM many), p_partkey = ALL (FROM many) FROM part
"""


def party_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the nation and debt flag of customers and suppliers, with and without duplicates."""

    def read_parties(table: str, prefix: str) -> DataFrame:
        return read_table(spark, data_dir, table).select(
            col(f"{prefix}_nationkey").alias("nation_key"),
            (col(f"{prefix}_acctbal") < 0).alias("in_debt"),
        )

    parties = read_parties("customer", "c").union(read_parties("supplier", "s"))
    return _union_with_labels(
        "union_type", {"all": parties, "distinct": parties.distinct()}
    )


PARTY_UNION_SQL = """
WITH c AS (SELECT c_nationkey AS nation_key, c_acctbal < 0 AS in_debt FROM customer),
     s AS (SELECT s_nationkey, s_acctbal < 0 FROM supplier)
SELECT 'all' AS union_type, * FROM (FROM c UNION ALL FROM s)
UNION ALL SELECT 'distinct', * FROM (FROM c UNION FROM s)
"""


def _read_urgent_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "orders").filter(
        col("o_orderpriority") == "1-URGENT"
    )


def _union_with_labels(name: str, dfs_by_label: dict[str, DataFrame]) -> DataFrame:
    labelled_dfs = (
        df.select(lit(label).alias(name), "*") for label, df in dfs_by_label.items()
    )
    return reduce(DataFrame.unionByName, labelled_dfs)
