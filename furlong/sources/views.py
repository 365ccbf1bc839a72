"""Query a store's tables with SQL, given only the store's location."""

from pyspark.sql import DataFrame

from furlong.schemas import RAW_TABLES, Table
from furlong.sources.store import Store


def _get_table_names(store: Store) -> set[str]:
    table_names = {
        name.removesuffix(".parquet")
        for name in store.folder.names()
        if not name.startswith(("_", "."))
    }
    return table_names | (_get_table_names(store.base) if store.base else set())


def read_stored_tables(store: Store) -> dict[str, DataFrame]:
    """Return the current snapshot of every table with its declared schema, keyed by table name."""
    raw_tables = {table.name: table for table in RAW_TABLES}
    table_dfs = {}
    for name in sorted(_get_table_names(store)):
        if manifest := store.listing(name):
            table = (
                Table.from_layout(name, manifest["layout"])
                if manifest["layout"]
                else raw_tables.get(name)
            )
            table_dfs[name] = (
                store.read(table)
                if table
                else store.spark.read.parquet(*manifest["files"])
            )
    return table_dfs


def _quote_identifier(name: str) -> str:
    return "`{}`".format(name.replace("`", "``"))


def _escape_braces(text: str) -> str:
    return text.replace("{", "{{").replace("}", "}}")


def run_sql(store: Store, query: str) -> DataFrame:
    """Run a read-only SQL query against the current snapshots of the store's tables.

    The tables are defined as CTEs and the query is wrapped in parentheses. Spark therefore rejects write
    statements, and no views remain in the session to go stale after a later commit.
    """
    table_dfs = read_stored_tables(store)
    if not table_dfs:
        raise FileNotFoundError(f"No tables in {store.folder.location}")
    ctes = [
        f"{_escape_braces(_quote_identifier(name))} AS (TABLE {{t{index}}})"
        for index, name in enumerate(table_dfs)
    ]
    statement = f"WITH {', '.join(ctes)} (\n{_escape_braces(query.strip().removesuffix(';'))}\n)"
    return store.spark.sql(
        statement, **{f"t{index}": df for index, df in enumerate(table_dfs.values())}
    )
