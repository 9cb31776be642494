"""Tables kept run by run: each run adds rows and retracts keys, and all tables change at once.

The rows of a table ``t`` lie in ``t__rows``, in a partition for the run that added them. Keys
that a run takes back lie in ``t__retracted``; they hide the rows of earlier runs only. What is
published says a single view, ``published_run``: the number of the last whole run and, for every
table, the first run whose rows still count. The tables' own views read it, so that replacing it
is the one statement that shows a run's rows in all tables together.

A run that was stopped has published nothing; the next one has the same number and writes over
what it left. A table is replaced in full by counting its rows from that run on. Partitions of
runs before a table's first one aren't read any more and may be dropped.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import types as T

from starmart.plans.publish import Namespace

STATE = "published_run"
_NOTES = "starmart.notes"


@dataclass(frozen=True)
class Run:
    """A published state: the run, the first run that counts for each table, and notes such as a mark."""

    number: int = 0
    first: Mapping[str, int] = field(default_factory=dict)
    notes: Mapping[str, str | int] = field(default_factory=dict)


class RunTables:
    """The tables of one namespace, whose ``keys`` name the columns by which rows are retracted."""

    def __init__(self, ns: Namespace, keys: Mapping[str, Sequence[str]]):
        self.ns = ns
        self.keys = keys

    def published(self) -> Run:
        """The last whole run; number 0 if there is none."""
        text = self.ns.property(STATE, _NOTES)
        return Run(**json.loads(text)) if text else Run()

    def create(self, schemas: Mapping[str, T.StructType]) -> None:
        """Create the tables that don't exist yet, without rows, and their views."""
        if not self.ns.has(STATE):
            self.publish(Run(0, dict.fromkeys(schemas, 1)))
        for table, schema in schemas.items():
            columns = [f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields]
            keys = [c for c, f in zip(columns, schema.fields) if f.name in self.keys[table]]
            for name, parts in ((f"{table}__rows", columns), (f"{table}__retracted", keys)):
                self.ns.spark.sql(
                    f"CREATE TABLE IF NOT EXISTS {self.ns.qualified(name)} ({', '.join(parts)}, run BIGINT) USING parquet PARTITIONED BY (run)"
                )
            state = self.ns.qualified(STATE)
            text = self._select(table, schema.names, f"(SELECT run FROM {state})", f"(SELECT `{table}` FROM {state})")
            self.ns.spark.sql(f"CREATE OR REPLACE VIEW {self.ns.qualified(table)} AS {text}")

    def _select(self, table: str, columns: Sequence[str], run: str, first: str) -> str:
        rows, retracted = self.ns.qualified(f"{table}__rows"), self.ns.qualified(f"{table}__retracted")
        same = " AND ".join(f"s.`{key}` <=> r.`{key}`" for key in self.keys[table])
        return (
            f"SELECT {', '.join(f's.`{c}`' for c in columns)} FROM (SELECT * FROM {rows} WHERE run BETWEEN {first} AND {run}) s "
            f"LEFT ANTI JOIN (SELECT * FROM {retracted} WHERE run BETWEEN {first} AND {run}) r ON {same} AND r.run > s.run"
        )

    def read(self, table: str, run: Run) -> DataFrame:
        """The rows of a table as of a run, published or not."""
        columns = [c for c in self.ns.table(f"{table}__rows").columns if c != "run"]
        return self.ns.spark.sql(self._select(table, columns, str(run.number), str(run.first[table])))

    def added(self, table: str, run: Run) -> DataFrame:
        """Only the rows that the run itself added."""
        return self.ns.table(f"{table}__rows").where(f"run = {run.number}").drop("run")

    def write(self, table: str, run: Run, rows: DataFrame, retracted: DataFrame | None = None) -> None:
        """Store what ``run`` adds to a table, and the keys whose earlier rows it takes back."""
        for name, frame in ((f"{table}__rows", rows), (f"{table}__retracted", retracted)):
            if frame is not None:
                columns = [c for c in self.ns.table(name).columns if c != "run"]
                self.ns.overwrite_partitions(name, frame.select(*columns), f"run = {run.number}")

    def clear(self, table: str, run: Run) -> None:
        """Empty what a stopped attempt at ``run`` left in a table that the run doesn't change."""
        for name in (f"{table}__rows", f"{table}__retracted"):
            left = self.ns.table(name).where(f"run = {run.number}")
            if not left.isEmpty():
                none = self.ns.spark.createDataFrame([], left.drop("run").schema)
                self.ns.overwrite_partitions(name, none, f"run = {run.number}")

    def publish(self, run: Run) -> None:
        """Show the rows of ``run`` in all tables at once."""
        notes = json.dumps({"number": run.number, "first": dict(run.first), "notes": dict(run.notes)})
        columns = ", ".join(f"{number} AS `{name}`" for name, number in {"run": run.number, **run.first}.items())
        self.ns.spark.sql(f"CREATE OR REPLACE VIEW {self.ns.qualified(STATE)} TBLPROPERTIES ('{_NOTES}' = '{notes}') AS SELECT {columns}")
