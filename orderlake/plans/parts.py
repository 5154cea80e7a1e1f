"""Tables that take many small batches: a snapshot, and parts with the changes since.

Writing a whole snapshot for every small batch costs the size of the table each time. Here a batch only
adds a part of its own rows. Readers see the snapshot merged with its pending parts, and ``fold`` writes
that state as the next snapshot, once for all of them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.operators.merge import upsert_newest
from orderlake.plans.common import JobContext
from orderlake.session import new_run_id
from orderlake.sources.lake import COMMIT_MARKER, list_children, path_exists

FOLDED_SCHEMA = "part string"


class ChangeParts:
    """The change parts beside one snapshot table of the lake."""

    def __init__(self, ctx: JobContext, layer: str, table: str):
        self.ctx, self.layer, self.table = ctx, layer, table
        self.folder = ctx.lake.path(layer, f"{table}_parts")
        self.folded_table = f"{table}_folded"

    def committed(self) -> list[str]:
        """Names of all complete parts, in the order of their batches."""
        return [name for name in list_children(self.ctx.spark, self.folder)
                if path_exists(self.ctx.spark, f"{self.folder}/{name}/{COMMIT_MARKER}")]

    def pending(self) -> list[str]:
        """Names of the parts that no snapshot holds yet."""
        if not self.ctx.lake.has_table(self.layer, self.folded_table):
            return self.committed()
        folded = {r.part for r in self.ctx.lake.read(self.layer, self.folded_table).collect()}
        return [name for name in self.committed() if name not in folded]

    def add(self, batch_id: int, rows: DataFrame, key: str) -> None:
        """Store a batch, sorted by ``key``. A batch that is already there is not stored again; what an
        interrupted write left behind is never read."""
        if not self.has(batch_id):
            rows.sortWithinPartitions(key).write.parquet(f"{self.folder}/{batch_id:012d}-{new_run_id()}")

    def has(self, batch_id: int) -> bool:
        return any(name.startswith(f"{batch_id:012d}-") for name in self.committed())

    def rows(self, parts: Sequence[str] | None = None) -> DataFrame | None:
        """All rows of the named parts (default: of every part)."""
        parts = self.committed() if parts is None else parts
        if not parts:
            return None
        return self.ctx.spark.read.option("mergeSchema", "true").parquet(*[f"{self.folder}/{name}" for name in parts])

    def unmerged(self) -> DataFrame | None:
        """The rows of the snapshot and of the pending parts, with older versions among them."""
        snapshot = self.ctx.lake.read_snapshot(self.layer, self.table)
        changes = self.rows(self.pending())
        if snapshot is None or changes is None:
            return changes if snapshot is None else snapshot
        return snapshot.unionByName(changes, allowMissingColumns=True)

    def read(self, keys: Sequence[str], version_order: Sequence[str]) -> DataFrame | None:
        """The current rows: of each key, the newest version in the snapshot and the pending parts."""
        snapshot = self.ctx.lake.read_snapshot(self.layer, self.table)
        changes = self.rows(self.pending())
        if changes is None:
            return snapshot
        return upsert_newest(snapshot, changes, keys, version_order, small_batch=True)

    def fold(self, state: DataFrame | None, parts: Sequence[str]) -> None:
        """Store ``state``, which covers ``parts``, as the next snapshot.

        The parts are marked afterwards. A run that stops in between folds them again, which changes
        nothing, because an equal or older version never replaces a stored one.
        """
        if state is None or not parts:
            return
        self.ctx.lake.write_snapshot(state, self.layer, self.table)
        marks = self.ctx.spark.createDataFrame([(part,) for part in parts], FOLDED_SCHEMA)
        self.ctx.lake.append(marks, self.layer, self.folded_table)
