"""Named tables that change together or not at all.

A store is a root folder and a database of the session's catalog.  Its tables are
views over stored folders.  One small table, ``releases``, says which loads are
published and which copy of the marts is current.  Publishing appends one row to it.
That row is one file, and committing it is the only step that readers can see, so
every table shows either the state before a job or the state after it.

The marts have two copies, ``slot`` 0 and 1, which take turns: a job writes the copy
that nobody reads.  A query that still runs when two further jobs have been
published can lose its files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from msgpulse.schemas import DIM_MESSAGE_COLUMNS, MESSAGE_COLUMNS, STATUS_COLUMNS
from msgpulse.sources.tables import append_table, read_table, replace_table

_RELEASES = "release string, load_id string, slot int"

#: Columns of the marts by table name.
MARTS = {"dim_messages": DIM_MESSAGE_COLUMNS, "fact_statuses": ("status", "status_count")}
#: Columns of the loaded tables by table name.
LOADED = {"messages": MESSAGE_COLUMNS, "statuses": STATUS_COLUMNS}


def releases(spark: SparkSession, root: str) -> DataFrame:
    """All publications of a store: their name, the load they added (if any) and the marts' slot."""
    try:
        return read_table(spark, f"{root}/releases", _RELEASES)
    except AnalysisException:
        return spark.createDataFrame([], _RELEASES)


def published_loads(spark: SparkSession, root: str) -> list[str]:
    """Loads whose rows the named tables show."""
    return [r[0] for r in releases(spark, root).where(F.col("load_id").isNotNull()).select("load_id").distinct().collect()]


def free_slot(spark: SparkSession, root: str) -> int:
    """The copy of the marts that no reader sees."""
    current = releases(spark, root).agg(F.max_by("slot", "release")).first()[0]
    return 0 if current is None else 1 - current


def write_mart(df: DataFrame, root: str, name: str, slot: int) -> None:
    """Replace one copy of a mart."""
    replace_table(df.select(*MARTS[name]), f"{root}/named/{name}/slot={slot}")


def publish(spark: SparkSession, database: str, root: str, release: str, slot: int, load_id: str | None = None) -> None:
    """Make a load and a copy of the marts current, all at once, and name the tables if they have no names yet.

    Releases are ordered by their names, so a later one needs a greater name."""
    append_table(spark.createDataFrame([(release, load_id, slot)], _RELEASES).coalesce(1), f"{root}/releases")
    name_tables(spark, database, root)


def name_tables(spark: SparkSession, database: str, root: str) -> None:
    """Give the store's tables their names in the catalog; existing names stay as they are."""
    def stored(path: str) -> str:
        return "parquet.`" + f"{root}/{path}".replace("`", "``") + "`"

    spark.sql("CREATE DATABASE IF NOT EXISTS IDENTIFIER(:name)", args={"name": database})
    shown = {name: (columns, name, f"load_id IN (SELECT load_id FROM {stored('releases')})") for name, columns in LOADED.items()}
    shown |= {name: (columns, f"named/{name}", f"slot = (SELECT max_by(slot, release) FROM {stored('releases')})") for name, columns in MARTS.items()}
    for name, (columns, path, current) in shown.items():
        listed = ", ".join(f"`{c}`" for c in columns)
        spark.sql(f"CREATE VIEW IF NOT EXISTS `{database}`.`{name}` AS SELECT {listed} FROM {stored(path)} WHERE {current}")


def named_table(spark: SparkSession, database: str, name: str) -> DataFrame:
    return spark.table(f"`{database}`.`{name}`")
