"""Totals kept from a stream: small batch results that are folded into snapshots.

Each micro-batch adds its totals as a part of its own.  When enough parts have
gathered, they and the last snapshot are summed into a new snapshot.  Which
snapshot and parts count is written down as a new state after every step, in a
single small file, so a reader sees each finished batch exactly once, and a
writer that stops anywhere goes on from the last state.

Parts, snapshots and states are written to a fixed number of places in turn,
each replacing what has long been folded.  So the number of files does not
grow, and a reader that began before a folding can finish during the next
batches.  One writer is assumed.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.warehouse.store import holds_no_data

STATE = "version long, last_batch long, snapshot int, parts array<int>, next_part int"
STATES = 4
SNAPSHOTS = 3


@dataclass(frozen=True)
class State:
    """Which batches are in the table, and where their totals lie."""

    version: int = 0
    last_batch: int = -1
    snapshot: int | None = None
    parts: tuple[int, ...] = ()
    next_part: int = 0


class FoldedTotals:
    """A table of sums per key under ``root``; NULL is a key value of its own."""

    def __init__(self, spark: SparkSession, root: str, keys: list[str], schema: str, fold_every: int = 20):
        self.spark = spark
        self.root = root.rstrip("/")
        self.keys = keys
        self.schema = schema
        self.fold_every = fold_every

    def state(self) -> State:
        """The latest state; a state that is being replaced meanwhile is an old one."""
        try:
            rows = self.spark.read.schema(STATE).option("ignoreMissingFiles", "true").parquet(f"{self.root}/state/*").collect()
        except AnalysisException as error:
            if not holds_no_data(error):
                raise
            rows = []
        if not rows:
            return State()
        last = max(rows, key=lambda row: row["version"])
        return State(last["version"], last["last_batch"], last["snapshot"], tuple(last["parts"]), last["next_part"])

    def _enter(self, state: State) -> State:
        row = (state.version, state.last_batch, state.snapshot, list(state.parts), state.next_part)
        new = self.spark.createDataFrame([row], STATE).coalesce(1)
        new.write.mode("overwrite").parquet(f"{self.root}/state/{state.version % STATES}")
        return state

    def _sums(self, rows: DataFrame) -> DataFrame:
        return rows.groupBy(*self.keys).agg(*[F.sum(name).alias(name) for name in rows.columns if name not in self.keys])

    def read(self, state: State | None = None) -> DataFrame:
        """The sums over all batches finished so far."""
        state = state or self.state()
        paths = [f"{self.root}/parts/{part}" for part in state.parts]
        if state.snapshot is not None:
            paths.append(f"{self.root}/snapshots/{state.snapshot}")
        reader = self.spark.read.schema(self.schema)
        return self._sums(reader.parquet(*paths) if paths else self.spark.createDataFrame([], self.schema))

    def add(self, totals: DataFrame, batch_id: int) -> None:
        """Add a batch's totals; a batch that a restart sends again changes nothing."""
        state = self.state()
        if batch_id <= state.last_batch:
            return
        # Twice as many places as parts in use: folded parts stay for readers until the next folding.
        totals.write.mode("overwrite").parquet(f"{self.root}/parts/{state.next_part}")
        following = (state.next_part + 1) % (2 * self.fold_every)
        state = self._enter(State(state.version + 1, batch_id, state.snapshot, (*state.parts, state.next_part), following))
        if len(state.parts) >= self.fold_every:
            self.fold()

    def fold(self) -> None:
        """Sum the last snapshot and all parts into a new snapshot, which then replaces them."""
        state = self.state()
        if not state.parts:
            return
        place = 0 if state.snapshot is None else (state.snapshot + 1) % SNAPSHOTS
        self.read(state).write.mode("overwrite").parquet(f"{self.root}/snapshots/{place}")
        self._enter(State(state.version + 1, state.last_batch, place, (), state.next_part))
