"""Catalog-table sinks: the same write rules as the database sinks, for
history and boards kept as tables in Spark's catalog (a lakehouse layout).

* ``append_to_table`` adds rows and never rewrites earlier ones.
* ``replace_table_rows`` is an ``INSERT OVERWRITE``: the table keeps its
  definition (columns, types, location) and holds exactly the new rows.
* ``CycleTables`` writes a cycle's rows and boards as one commit that can be
  repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickmetrics.schemas import BOARD, METRIC_COLUMNS, METRICS
from tickmetrics.session import run_dir


def append_to_table(df: DataFrame, table: str) -> None:
    """Append ``df`` to an existing catalog table, matching columns by position."""
    df.write.insertInto(table, overwrite=False)


def replace_table_rows(df: DataFrame, table: str) -> None:
    """Replace the rows of an existing catalog table with ``df``."""
    df.write.insertInto(table, overwrite=True)


class CycleTables:
    """The metrics history and both boards as catalog tables that change together.

    A cycle's outputs are first written to a new folder, and the history table
    notes that folder before any table changes. Then the history's partition of
    that cycle and both boards are overwritten from it, and the note is removed.
    Each of these steps can be repeated: a cycle that is run again replaces its
    own rows, and one that died half-way is completed from its folder before
    anything else is written.
    """

    NOTE = "cycle.unfinished"

    def __init__(self, spark: SparkSession, history: str = "metrics_history", gainers: str = "gainers",
                 losers: str = "losers", location: str | None = None):
        """Create the tables that don't exist yet, under ``location`` or in the warehouse."""
        self.spark, self.history, self.boards = spark, history, {"gainers": gainers, "losers": losers}
        for name, schema in ((history, METRICS), (gainers, BOARD), (losers, BOARD)):
            columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema)
            cycle = ", cycle string) USING parquet PARTITIONED BY (cycle)" if name == history else ") USING parquet"
            place = f" LOCATION '{location}/{name}'" if location else ""
            spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({columns}{cycle}{place}")

    def new_folder(self) -> str:
        """Where a cycle's outputs go first, as ``history``, ``gainers`` and ``losers``."""
        return run_dir(self.spark, "cycle")

    def commit(self, cycle: str, folder: str) -> None:
        """Make the outputs in ``folder`` the rows of ``cycle`` and the current boards."""
        self.spark.sql(f"ALTER TABLE {self.history} SET TBLPROPERTIES ('{self.NOTE}' = '{cycle}|{folder}')")
        self.finish()

    def finish(self) -> None:
        """Complete the noted cycle, if there is one."""
        notes = {r["key"]: r["value"] for r in self.spark.sql(f"SHOW TBLPROPERTIES {self.history}").collect()}
        if self.NOTE not in notes:
            return
        cycle, folder = notes[self.NOTE].split("|", 1)
        rows = self.spark.read.schema(METRICS).parquet(f"{folder}/history").select(*METRIC_COLUMNS)
        self.spark.sql(f"INSERT OVERWRITE TABLE {self.history} PARTITION (cycle = '{cycle}') SELECT * FROM {{rows}}", rows=rows)
        for board, table in self.boards.items():
            replace_table_rows(self.spark.read.schema(BOARD).parquet(f"{folder}/{board}"), table)
        self.spark.sql(f"ALTER TABLE {self.history} UNSET TBLPROPERTIES ('{self.NOTE}')")
