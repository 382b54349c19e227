"""Named tables, views and saved queries in the session's catalog.

Names and values are always bound as parameters to prevent SQL injection.
"""

import uuid
from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from gleanery.operators.relational import assign_ids, delete_where, update_where
from gleanery.sources.folders import Folder


def unique_name(prefix: str) -> str:
    """Generate a catalog name that is unique across runs."""
    return f"{prefix}_{uuid.uuid4().hex}"


class NamedTable:
    """A Parquet table in the catalog that supports updates, deletes and schema evolution.

    Parquet files are immutable, so each change is written to a new subdirectory of ``path``
    before the catalog entry is pointed at it. A failure before that leaves the old data intact.
    """

    def __init__(self, spark: SparkSession, name: str, path: str):
        self.name = name
        self._spark = spark
        self._folder = Folder(spark, path)
        self._staged = f"{name}__staged"
        if spark.catalog.tableExists(self._staged):
            self._promote()

    def create(
        self, schema: StructType, defaults: Mapping[str, Any] | None = None
    ) -> None:
        """Create an empty table. ``defaults`` fill the columns that an insert omits."""
        defaults = defaults or {}
        param_names = {name: f"default_{index}" for index, name in enumerate(defaults)}
        columns_ddl = ", ".join(
            StructType([field]).toDDL()
            + (
                f" DEFAULT :{param_names[field.name]}"
                if field.name in param_names
                else ""
            )
            for field in schema
        )
        self._run(
            f"CREATE TABLE IDENTIFIER(:name) ({columns_ddl}) USING parquet LOCATION :location",
            location=self._folder.next_version().path,
            **{param_names[name]: value for name, value in defaults.items()},
        )

    def read(self) -> DataFrame:
        return self._spark.table(self.name)

    def replace(self, df: DataFrame) -> None:
        """Create or overwrite the table with ``df``, which may be derived from the table itself."""
        location = self._folder.next_version().path
        df.write.parquet(location)
        catalog = self._spark.catalog
        if not catalog.tableExists(self.name):
            catalog.createTable(self.name, location, "parquet", df.schema)
        elif self.read().dtypes == df.dtypes:
            self._run(
                "ALTER TABLE IDENTIFIER(:name) SET LOCATION :location",
                location=location,
            )
        else:
            # Schema changes are not atomic; an interrupted swap is completed on the next open.
            catalog.createTable(self._staged, location, "parquet", df.schema)
            self._promote()

    def insert(self, df: DataFrame) -> None:
        """Append rows by column name. Omitted columns get defaults; explicit nulls are kept."""
        statement = "INSERT INTO IDENTIFIER(:name) BY NAME SELECT * FROM {rows}"
        self._spark.sql(statement, {"name": self.name}, rows=df)

    def insert_values(
        self, columns: Sequence[str], values: Sequence[Sequence[Any]]
    ) -> None:
        """Append rows of literal values for the given columns."""
        self.insert(
            self._spark.createDataFrame(values, self.read().select(*columns).schema)
        )

    def insert_with_ids(
        self, df: DataFrame, id_column: str, order: Sequence[str]
    ) -> None:
        """Append rows, assigning consecutive IDs after the current maximum.

        IDs are assigned by sorting on the ``order`` columns, which need not exist in the table.
        """
        existing_df = self.read()
        with_ids_df = assign_ids(df, id_column, order, existing_df)
        self.insert(with_ids_df.drop(*(set(order) - set(existing_df.columns))))

    def update(self, condition: Column, values: Mapping[str, Column]) -> None:
        self.replace(update_where(self.read(), condition, values))

    def delete(self, condition: Column | None = None) -> None:
        """Delete the matching rows, or all rows if there is no condition. The schema is kept."""
        self.replace(
            delete_where(self.read(), lit(True) if condition is None else condition)
        )

    def alter(
        self,
        *,
        add: Mapping[str, str] | None = None,
        drop: Sequence[str] = (),
        retype: Mapping[str, str] | None = None,
        rename: Mapping[str, str] | None = None,
    ) -> None:
        """Alter the schema in one rewrite. Added columns are null; renames are applied last."""
        cast_columns = {
            name: col(name).cast(dtype) for name, dtype in (retype or {}).items()
        }
        added_columns = [
            lit(None).cast(dtype).alias(name) for name, dtype in (add or {}).items()
        ]
        df = (
            self.read()
            .drop(*drop)
            .withColumns(cast_columns)
            .select("*", *added_columns)
        )
        self.replace(df.withColumnsRenamed(dict(rename or {})))

    def drop(self) -> None:
        """Drop the table from the catalog without deleting its data files."""
        self._run("DROP TABLE IF EXISTS IDENTIFIER(:name)")

    def _promote(self) -> None:
        self.drop()
        statement = "ALTER TABLE IDENTIFIER(:staged) RENAME TO IDENTIFIER(:name)"
        self._run(statement, staged=self._staged)

    def _run(self, statement: str, **values: Any) -> None:
        self._spark.sql(statement, {"name": self.name, **values})


class NamedView:
    """A catalog view that is re-evaluated on every read."""

    def __init__(self, spark: SparkSession, name: str):
        self.name = name
        self._spark = spark

    def define(self, query: str, **tables: str) -> None:
        """Create or replace the view, filling the query's ``{placeholders}`` from ``tables``."""
        statement = f"CREATE OR REPLACE VIEW IDENTIFIER(:name) AS {_substitute_table_names(query, tables)}"
        self._spark.sql(statement, {"name": self.name})

    def read(self) -> DataFrame:
        return self._spark.table(self.name)

    def drop(self) -> None:
        self._spark.sql("DROP VIEW IF EXISTS IDENTIFIER(:name)", {"name": self.name})


class SavedQuery:
    """A named, parameterized query registered as a session-scoped SQL table function."""

    def __init__(self, spark: SparkSession, name: str):
        self.name = name
        self._spark = spark

    def define(self, parameters: str, query: str, **tables: str) -> None:
        """Register the query, filling its ``{placeholders}`` from ``tables``.

        ``parameters`` is a SQL parameter list, such as ``"segment STRING"``.
        """
        self._spark.sql(
            f"CREATE OR REPLACE TEMPORARY FUNCTION IDENTIFIER(:name)({parameters}) "
            f"RETURNS TABLE RETURN {_substitute_table_names(query, tables)}",
            {"name": self.name},
        )

    def __call__(self, *values: Any) -> DataFrame:
        placeholders = ", ".join("?" * len(values))
        return self._spark.sql(
            f"SELECT * FROM IDENTIFIER(?)({placeholders})", [self.name, *values]
        )

    def drop(self) -> None:
        self._spark.sql(
            "DROP TEMPORARY FUNCTION IF EXISTS IDENTIFIER(:name)", {"name": self.name}
        )


def _substitute_table_names(query: str, tables: Mapping[str, str]) -> str:
    """Inline table names as quoted identifiers, since stored SQL cannot use bound parameters."""

    def quote_identifier(name: str) -> str:
        if "${" in name:
            raise ValueError(
                f"Spark would substitute a variable in the table name {name!r}"
            )
        return ".".join("`" + part.replace("`", "``") + "`" for part in name.split("."))

    return query.format(
        **{placeholder: quote_identifier(name) for placeholder, name in tables.items()}
    )
