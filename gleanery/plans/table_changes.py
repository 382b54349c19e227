"""Inserts, updates, deletes, schema changes, views and saved queries, on copies of the tables."""

from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from gleanery.operators.relational import delete_where
from gleanery.sources.catalog import NamedTable, NamedView, SavedQuery, unique_name
from gleanery.sources.scratch import create_scratch_dir
from gleanery.sources.tables import read_table


def customer_insert_suppliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert suppliers as customers, with auto-incremented IDs and defaults for missing columns."""
    customers = read_table(spark, data_dir, "customer").withColumn(
        "inserted", lit(False)
    )
    suppliers = read_table(spark, data_dir, "supplier").select(
        "s_suppkey",
        col("s_name").alias("c_name"),
        col("s_nationkey").alias("c_nationkey"),
    )
    defaults = {"c_name": "unnamed", "c_mktsegment": "UNASSIGNED", "inserted": True}
    with _temp_table(spark, "customer") as table:
        table.create(customers.schema, defaults)
        table.insert(customers)
        table.insert_with_ids(suppliers, "c_custkey", order=["s_suppkey"])
        return table.read()


CUSTOMER_INSERT_SUPPLIERS_SQL = """
SELECT *, false AS inserted FROM customer
UNION ALL
SELECT (SELECT coalesce(max(c_custkey), 0) FROM customer) + row_number() OVER (ORDER BY s_suppkey),
       s_name, s_nationkey, NULL, 'UNASSIGNED', true
FROM supplier
"""


def customer_update_where(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reset negative balances to zero, marking each as written off or settled by prior balance."""
    balance = col("c_acctbal")
    segment = when(balance < -500, "WRITTEN_OFF").otherwise("SETTLED")
    with _temp_table(spark, "customer") as table:
        table.replace(read_table(spark, data_dir, "customer"))
        table.update(balance < 0, {"c_acctbal": lit(0), "c_mktsegment": segment})
        return table.read()


CUSTOMER_UPDATE_WHERE_SQL = """
SELECT * REPLACE (
    CASE WHEN c_acctbal < 0 THEN 0 ELSE c_acctbal END AS c_acctbal,
    CASE WHEN c_acctbal < -500 THEN 'WRITTEN_OFF' WHEN c_acctbal < 0 THEN 'SETTLED'
         ELSE c_mktsegment END AS c_mktsegment
) FROM customer
"""


def order_delete_where(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete fulfilled orders placed before 1997, keeping rows where the predicate is null."""
    cutoff = lit("1997-01-01").cast("timestamp_ntz")
    with _temp_table(spark, "orders") as table:
        table.replace(read_table(spark, data_dir, "orders"))
        table.delete((col("o_orderstatus") == "F") & (col("o_orderdate") < cutoff))
        return table.read()


ORDER_DELETE_WHERE_SQL = """
SELECT * FROM orders WHERE (o_orderstatus = 'F' AND o_orderdate < '1997-01-01') IS NOT TRUE
"""


def customer_table_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate the customer schema (add, drop, rename and cast columns) with a temporary backup."""
    with _temp_table(spark, "customer") as table, _temp_table(
        spark, "backup"
    ) as backup:
        table.replace(read_table(spark, data_dir, "customer"))
        backup.replace(table.read())
        table.alter(
            add={"email": "string"},
            drop=["c_acctbal"],
            retype={"c_nationkey": "string"},
            rename={"c_mktsegment": "segment"},
        )
        backup.delete()
        return table.read()


CUSTOMER_TABLE_MIGRATION_SQL = """
SELECT c_custkey, c_name, c_nationkey::VARCHAR AS c_nationkey, c_mktsegment AS segment,
       NULL::VARCHAR AS email
FROM customer
"""


def customer_named_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read AUTOMOBILE customers through a view, including rows inserted after it was defined."""
    customers = read_table(spark, data_dir, "customer")
    in_debt = col("c_acctbal") < 0
    table = NamedTable(
        spark, unique_name("customer"), create_scratch_dir(spark, "customer")
    )
    table.replace(customers.filter(in_debt))
    view = NamedView(spark, unique_name("automobile_customers"))
    from_clause = "FROM {customers} WHERE c_mktsegment = 'AUTOMOBILE'"
    view.define(f"SELECT c_custkey, c_name {from_clause}", customers=table.name)
    view.define(
        f"SELECT c_custkey, c_name, c_nationkey {from_clause}", customers=table.name
    )
    table.insert(delete_where(customers, in_debt))
    result = view.read()
    view.drop()
    return result


CUSTOMER_NAMED_VIEW_SQL = """
SELECT c_custkey, c_name, c_nationkey FROM customer WHERE c_mktsegment = 'AUTOMOBILE'
"""


def saved_customer_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a saved query for customers by segment and nation with four sets of arguments.

    One call passes a SQL injection payload and another passes null.
    """
    views = {name: unique_name(name) for name in ("customer", "nation")}
    for name, view in views.items():
        read_table(spark, data_dir, name).createTempView(view)
    query = SavedQuery(spark, unique_name("customers_of"))
    query.define(
        "segment STRING, nation_name STRING",
        """
        SELECT c_custkey, c_name FROM {customer} JOIN {nation} ON c_nationkey = n_nationkey
        WHERE c_mktsegment = segment AND n_name = nation_name
        """,
        **views,
    )
    injection_payload = "x' OR '1'='1"
    call_args = [
        ("BUILDING", "NATION_11"),
        ("MACHINERY", "NATION_19"),
        (injection_payload, injection_payload),
        (None, "NATION_11"),
    ]
    results = [
        query(*args).select(lit(call_no).alias("call_no"), "*")
        for call_no, args in enumerate(call_args, 1)
    ]
    query.drop()
    for view in views.values():
        spark.catalog.dropTempView(view)
    return reduce(DataFrame.union, results)


SAVED_CUSTOMER_QUERY_SQL = """
SELECT call_no, c_custkey, c_name
FROM customer JOIN nation ON c_nationkey = n_nationkey
JOIN (
    VALUES (1, 'BUILDING', 'NATION_11'), (2, 'MACHINERY', 'NATION_19'),
           (3, 'x'' OR ''1''=''1', 'x'' OR ''1''=''1'), (4, NULL, 'NATION_11')
) AS calls (call_no, segment, nation_name) ON c_mktsegment = segment AND n_name = nation_name
"""


@contextmanager
def _temp_table(spark: SparkSession, label: str) -> Iterator[NamedTable]:
    """Yield a table and drop it from the catalog on exit. DataFrames read from it remain valid."""
    table = NamedTable(spark, unique_name(label), create_scratch_dir(spark, label))
    try:
        yield table
    finally:
        table.drop()
