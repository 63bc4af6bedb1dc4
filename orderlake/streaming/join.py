"""Second pipeline stage: a stream-stream join of the raw tables into the curated table.

Spark buffers rows that may still match in RocksDB and evicts them as the watermark advances. To
limit skew, the join key has three parts: the owner, the time bucket and a salt (``lane``).

Streaming a backlog would load all of it into state, only to evict it right away. Instead, each run
backfills the *settled* orders, those that no earlier run has seen and no later row can match, with
a batch join alongside its first micro-batch. Only the rows at either end of the backlog are streamed.
"""

import json
from collections.abc import Mapping
from concurrent.futures import Future
from dataclasses import asdict, dataclass, field, replace
from datetime import timedelta
from math import ceil
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    length,
    lit,
    timestamp_micros,
    timestamp_millis,
    unix_micros,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BooleanType

from orderlake.functions.clock import HOUR, MILLISECOND, to_micros, shift_timestamp
from orderlake.operators.interval_join import (
    MATCH_SPAN,
    matching_pairs,
    bucket_member_events,
    time_bucket,
)
from orderlake.operators.latest import has_owner_and_timestamp, filter_joinable_rows
from orderlake.operators.merge import cached
from orderlake.operators.messages import MAX_EPOCH_MILLIS
from orderlake.schemas import (
    ENRICHED_COLUMNS,
    ENRICHED_ORDER_SCHEMA,
    INGEST_COLUMNS,
    build_schema,
)
from orderlake.session import (
    use_default_conf,
    override_conf,
    run_concurrently,
    use_tuning_conf,
)
from orderlake.sources.lake import Lake
from orderlake.sources.storage import Folder
from orderlake.sources.table import Batch, Table, TableSpec
from orderlake.streaming.lanes import Lanes
from orderlake.streaming.runner import start, await_queries, get_writer_id

CURATED_WITH_UNMATCHED = TableSpec(
    "curated_with_unmatched",
    build_schema(ENRICHED_ORDER_SCHEMA, is_matched=BooleanType()),
    INGEST_COLUMNS,
)

_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_CONF = {
    _STATE_STORE_PROVIDER_KEY: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the row count would add a lookup to every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Use one state store per partition instead of four, with proportionally fewer checkpoint files.
    "spark.sql.streaming.join.stateFormatVersion": "3",
}
_SIGNALS_DIR = "signals"
_RUN_STATE_FILE = "run.json"
# Sentinel timestamp in epoch microseconds, earlier than year 1.
_MIN_TIME_MICROS = -(1 << 56)


@dataclass(frozen=True)
class JoinRules:
    """Match conditions and allowed lateness. These must not change for an existing checkpoint."""

    span: timedelta = MATCH_SPAN
    order_lateness: timedelta = 2 * HOUR
    member_lateness: timedelta = 3 * HOUR
    # Also emit unmatched orders once no match can arrive, and add the ``is_matched`` column.
    keep_unmatched: bool = False
    # Number of salts (lanes) for each hot owner's orders. By default, measured on the first start.
    hot_owners: Mapping[str, int] | None = None
    # Spark's initial watermark is 1970-01-01 00:00 and drops rows at or before that time. The join
    # shifts timestamps forward by this offset; the default preserves the earliest message timestamp.
    head_start: timedelta = MILLISECOND

    def cutoff(self, max_event_times: Mapping[str, int]) -> int:
        """Return the inclusive late-data cutoff, given each side's maximum event time."""
        if len(max_event_times) < 2:
            return _MIN_TIME_MICROS
        orders_cutoff = max_event_times["orders"] - to_micros(self.order_lateness)
        return min(
            orders_cutoff, max_event_times["members"] - to_micros(self.member_lateness)
        )


DEFAULT_JOIN_RULES = JoinRules()


@dataclass(frozen=True)
class _RunState:
    """A run's plan, saved at startup so a restart can replay it. Times are in microseconds."""

    first_batch: int = -1
    # Rows at or before this time are late. Spark's watermark is nearly equivalent, but has only
    # millisecond precision and loses per-side progress on restart.
    cutoff: int = _MIN_TIME_MICROS
    # Orders in (settled_after, settled_until] are backfilled from these table versions.
    settled_after: int = _MIN_TIME_MICROS
    settled_until: int = _MIN_TIME_MICROS
    versions: dict[str, int] = field(default_factory=dict)
    # Maximum event time seen on each side. Every batch saves it before committing.
    newest: dict[str, int] = field(default_factory=dict)

    @property
    def settles(self) -> bool:
        return self.settled_after < self.settled_until

    def having_seen(self, event_times_df: DataFrame) -> Self:
        """Return a copy with ``newest`` advanced by the given ``side`` and ``event_ts`` rows."""
        max_times = (
            event_times_df.groupBy("side").agg(F.max(unix_micros("event_ts"))).collect()
        )
        updates = {
            side: max(micros, self.newest.get(side, micros))
            for side, micros in max_times
        }
        return replace(self, newest=self.newest | updates)


class MembershipJoin:
    """Streams two raw tables into ``target``, joining orders to recent membership events."""

    def __init__(
        self,
        orders: Table,
        members: Table,
        target: Table,
        checkpoint_path: str,
        rules: JoinRules = DEFAULT_JOIN_RULES,
    ):
        self._spark = target.spark
        self._sources = {"orders": orders, "members": members}
        self._target = target
        self._checkpoint = Folder(self._spark, checkpoint_path)
        self._rules = rules

    @classmethod
    def of(cls, lake: Lake, rules: JoinRules = DEFAULT_JOIN_RULES) -> Self:
        """Create a join that writes to the lake's curated table or ``CURATED_WITH_UNMATCHED``."""
        if rules.keep_unmatched:
            target = lake.table(CURATED_WITH_UNMATCHED)
            job_name = "outer_join"
        else:
            target, job_name = lake.curated, "join"
        return cls(
            lake.raw_orders, lake.raw_members, target, lake.checkpoint(job_name), rules
        )

    def start(self, every: timedelta | None = None) -> StreamingQuery:
        """Start or resume the query, and return it once the backfill completes.

        A new checkpoint reprocesses all existing rows, so it requires an empty target.
        """
        if (
            not self._checkpoint.exists(_RUN_STATE_FILE)
            and not self._target.read().isEmpty()
        ):
            raise ValueError(
                f"empty {self._target.root.location} before taking a new checkpoint"
            )
        checkpoint_path = self._checkpoint.location
        streams = {
            side: table.stream(checkpoint_path, side)
            for side, table in self._sources.items()
        }
        run, lanes = run_concurrently(self._spark, self._begin_run, self._lanes)
        backfill_done: Future[None] = Future()

        def write_batch(batch_df: DataFrame, batch: Batch) -> None:
            self._store(batch_df, batch)
            # Wait before committing: a restart retries the backfill only if the run has no commits.
            backfill_done.result()

        configured_provider = self._spark.conf.get(_STATE_STORE_PROVIDER_KEY, None)
        with (
            # Use UTC so that day-based intervals are not off by an hour across DST transitions.
            override_conf(self._spark, {"spark.sql.session.timeZone": "UTC"}),
            use_default_conf(self._spark, {} if configured_provider else _ROCKSDB_CONF),
        ):
            query = start(
                self._joined(run, lanes, **streams), checkpoint_path, write_batch, every
            )
        try:
            if run.settles:
                with use_tuning_conf(self._spark):
                    self._settle(run)
        except BaseException:
            backfill_done.cancel()
            query.stop()
            raise
        backfill_done.set_result(None)
        return query

    def drain(self, *, sweep: bool = True) -> None:
        """Join all rows that have arrived since the last run, then stop.

        The rows form a single batch, so only data from earlier runs can make them late. With
        ``sweep``, a final no-data batch evicts expired state. Otherwise the next run evicts it
        during normal processing, which saves a state scan when that run follows soon.
        """
        no_data_batch_conf = {
            "spark.sql.streaming.noDataMicroBatches.enabled": str(sweep)
        }
        with use_tuning_conf(self._spark), override_conf(
            self._spark, no_data_batch_conf
        ):
            await_queries(self.start())

    def finish(self) -> None:
        """Signal the end of both inputs and process the remaining rows.

        No more matches can arrive, so orders still waiting for one are emitted as unmatched.
        Any row that arrives afterwards is treated as late.
        """
        self._checkpoint.put(f"{_SIGNALS_DIR}/end", "end of input")
        self.drain()

    def _begin_run(self) -> _RunState:
        """Plan a run over the new data, or reuse the last plan if that run was interrupted."""
        last_run = self._saved_run()
        commits = self._checkpoint.find("commits/[0-9]*")
        next_batch_id = 1 + max(
            (int(name.rpartition("/")[2]) for name in commits), default=-1
        )
        last_run_uncommitted = last_run.first_batch == next_batch_id
        if (last_run_uncommitted and last_run.settles) or self._checkpoint.exists(
            f"offsets/{next_batch_id}"
        ):
            return last_run

        versions, event_time_dfs = {}, []
        for side, table in self._sources.items():
            snapshot = table.snapshot()
            increment = snapshot.since(table.snapshot(last_run.versions.get(side, 0)))
            versions[side] = snapshot.version
            event_time_dfs.append(
                _select_event_times(filter_joinable_rows(increment.read()), side)
            )
        run = last_run.having_seen(DataFrame.union(*event_time_dfs))
        # Earlier runs have seen neither the orders after this time nor the events they match.
        seen_until = max(
            last_run.newest.values(), default=_MIN_TIME_MICROS
        ) + to_micros(self._rules.span)
        run = replace(
            run,
            first_batch=next_batch_id,
            cutoff=(
                last_run.cutoff
                if last_run_uncommitted
                else self._rules.cutoff(last_run.newest)
            ),
            settled_after=seen_until,
            settled_until=self._rules.cutoff(run.newest),
            versions=versions,
        )
        self._save(run)
        return run

    def _settle(self, run: _RunState) -> None:
        rules = self._rules
        start_micros = run.settled_after
        end_micros = run.settled_until
        orders, members = (
            table.snapshot(run.versions[side]).read()
            for side, table in self._sources.items()
        )
        joined_df = matching_pairs(
            filter_joinable_rows(orders).where(
                _event_time_between(start_micros, end_micros)
            ),
            members.where(
                _event_time_between(start_micros - to_micros(rules.span), end_micros)
            ),
            rules.span,
            rules.keep_unmatched,
        )
        self._target.append(
            joined_df,
            Batch(f"{get_writer_id(self._checkpoint)}-settled", run.first_batch),
        )

    def _joined(
        self, run: _RunState, lanes: Lanes, orders: DataFrame, members: DataFrame
    ) -> DataFrame:
        """Join the rows not covered by the backfill, and union in each one's ``side`` and event time."""
        rules = self._rules
        unjoinable_df = orders.where(~has_owner_and_timestamp())
        orders = lanes.deal_orders(orders).where(_is_needed_by_stream(run, timedelta()))
        members = lanes.deal_members(members).where(
            _is_needed_by_stream(run, rules.span)
        )
        event_times_df = _select_event_times(orders, "orders").union(
            _select_event_times(members, "members")
        )
        orders = orders.withColumn("bucket", time_bucket(rules.span))
        orders = self._with_watermark(orders, "event_ts", rules.order_lateness)
        members = bucket_member_events(members, rules.span, "lane")
        members = self._with_watermark(members, "member_ts", rules.member_lateness)

        join_keys = {
            name: f"member_{name}" for name in ("order_owner", "bucket", "lane")
        }
        join_conditions = [
            col(left) == col(right) for left, right in join_keys.items()
        ] + [
            col("event_ts") >= col("member_ts"),
            col("event_ts") <= col("member_ts") + lit(rules.span),
        ]
        join_type = "left_outer" if rules.keep_unmatched else "inner"
        joined_df = orders.join(
            members.withColumnsRenamed(join_keys), join_conditions, join_type
        ).withColumn("event_ts", shift_timestamp("event_ts", -rules.head_start))
        if rules.keep_unmatched:
            # Orders with no owner or timestamp can never match, so they bypass the state store.
            joined_df = joined_df.unionByName(unjoinable_df, allowMissingColumns=True)
        enriched_df = joined_df.select(
            *ENRICHED_COLUMNS, col("member_ts").isNotNull().alias("is_matched")
        )
        return enriched_df.unionByName(event_times_df, allowMissingColumns=True)

    def _with_watermark(
        self, df: DataFrame, time_col: str, lateness: timedelta
    ) -> DataFrame:
        delay = f"{ceil(lateness / MILLISECOND)} milliseconds"
        df = df.withColumn(time_col, shift_timestamp(time_col, self._rules.head_start))
        if not self._rules.keep_unmatched:
            return df.withWatermark(time_col, delay)
        # The sentinel row from finish() advances the watermark past every possible event and is then
        # dropped. It needs a join key, or Spark would filter it out before the watermark. The key
        # can't be a literal, or Spark would filter the other side by it when the sentinel arrives alone.
        self._checkpoint.make(_SIGNALS_DIR)
        sentinel_ts = timestamp_millis(lit(2 * MAX_EPOCH_MILLIS))
        sentinel_df = self._spark.readStream.text(
            self._checkpoint / _SIGNALS_DIR
        ).select(
            col("value").alias("order_owner"),
            *(length("value").alias(name) for name in ("bucket", "lane")),
            sentinel_ts.alias(time_col),
        )
        with_sentinel_df = df.unionByName(sentinel_df, allowMissingColumns=True)
        return with_sentinel_df.withWatermark(time_col, delay).where(
            col(time_col) < sentinel_ts
        )

    def _lanes(self) -> Lanes:
        """Return the salting plan, which is fixed on the first start because state depends on it."""

        def plan_salting() -> dict:
            if self._rules.hot_owners is not None:
                return asdict(Lanes(dict(self._rules.hot_owners), {}))
            lanes = Lanes.measure(*(table.read() for table in self._sources.values()))
            # An order replicated across several salts would appear unmatched in most of them.
            return asdict(
                replace(lanes, by_members={}) if self._rules.keep_unmatched else lanes
            )

        return Lanes(**self._checkpoint.decided_once("lanes", plan_salting))

    def _store(self, batch_df: DataFrame, batch: Batch) -> None:
        with cached(batch_df):
            is_join_result = col("side").isNull()
            self._save(self._saved_run().having_seen(batch_df.where(~is_join_result)))
            self._target.append(batch_df.where(is_join_result), batch)

    def _saved_run(self) -> _RunState:
        is_saved = self._checkpoint.exists(_RUN_STATE_FILE)
        return (
            _RunState(**json.loads(self._checkpoint.read(_RUN_STATE_FILE)))
            if is_saved
            else _RunState()
        )

    def _save(self, run: _RunState) -> None:
        self._checkpoint.put(_RUN_STATE_FILE, json.dumps(asdict(run)))


def join_raw_tables(
    spark: SparkSession,
    root: str,
    rules: JoinRules = DEFAULT_JOIN_RULES,
    every: timedelta | None = None,
) -> None:
    """Populate the curated table of the lake at ``root``, once or at the trigger interval ``every``."""
    join = MembershipJoin.of(Lake(spark, root), rules)
    if every is None:
        join.drain()
    else:
        await_queries(join.start(every))


def _select_event_times(df: DataFrame, side: str) -> DataFrame:
    return df.select(lit(side).alias("side"), "event_ts")


def _is_needed_by_stream(run: _RunState, lookahead: timedelta) -> Column:
    """Check that a row is not late and is needed for streamed orders up to ``lookahead`` after it."""
    is_backfilled = _event_time_between(
        run.settled_after, run.settled_until - to_micros(lookahead)
    )
    return (
        has_owner_and_timestamp()
        & _event_time_after(run.cutoff)
        & ~(is_backfilled & lit(run.settles))
    )


def _event_time_between(start_micros: int, end_micros: int) -> Column:
    return _event_time_after(start_micros) & ~_event_time_after(end_micros)


def _event_time_after(micros: int) -> Column:
    """Build a plain comparison on ``event_ts`` so predicate pushdown can skip files and row groups."""
    return col("event_ts") > timestamp_micros(lit(micros))
