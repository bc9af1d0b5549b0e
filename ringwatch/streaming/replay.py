"""Replay historical data through a streaming job, to backfill its tables or to test a change."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from datetime import datetime, timedelta, timezone
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ringwatch.runtime.parallel import run_in_parallel
from ringwatch.runtime.scratch import create_scratch_dir
from ringwatch.sources.schemas import ALERT_LOG
from ringwatch.sources.store import Store
from ringwatch.sources.tables import Marketplace, append_table, filter_by_period
from ringwatch.streaming.sinks import TRIGGER_AVAILABLE_NOW, await_all
from ringwatch.streaming.sources import read_stream


def _get_arrival_time_column(name: str) -> str:
    return "alert_time" if name == ALERT_LOG else "loaded_at"


class StreamReplayer:
    """Copies all rows of the named tables, unchanged, to a landing directory (``inbox``) in original arrival order.

    The history is split into chunks at the ``cuts`` timestamps, by default into ``num_chunks`` equal periods. Files
    within a chunk are not ordered by time, so order-sensitive jobs should set ``whole`` to read each chunk as one
    micro-batch. Otherwise the usual byte limit per micro-batch applies.
    """

    def __init__(
        self,
        history: Marketplace,
        *names: str,
        cuts: Sequence[datetime] | None = None,
        deliveries: int = 3,
        whole: bool = False,
    ) -> None:
        self._history = history
        self._names = names
        self._whole = whole
        self._cuts = list(cuts) if cuts is not None else self._even_cuts(deliveries)
        self.inbox = create_scratch_dir(history.spark, "inbox").path

    def _even_cuts(self, num_chunks: int) -> list[datetime]:
        arrival_seconds = F.unix_seconds(_get_arrival_time_column(self._names[0]))
        first, last = (
            self._history.table(self._names[0])
            .agg(F.min(arrival_seconds), F.max(arrival_seconds))
            .first()
        )
        if first is None:
            return []
        start = datetime.fromtimestamp(0, timezone.utc) + timedelta(seconds=first)
        return [
            start + timedelta(seconds=(last - first) * step // num_chunks)
            for step in range(1, num_chunks)
        ]

    def deliveries(self) -> Iterator[int]:
        """Write each chunk to the landing directory in turn and yield its 1-based number."""
        for chunk_number, period in enumerate(
            zip([None, *self._cuts], [*self._cuts, None]), start=1
        ):
            run_in_parallel(
                self._history.spark,
                *[partial(self._deliver, name, *period) for name in self._names],
            )
            yield chunk_number

    def _deliver(
        self, name: str, since: datetime | None, before: datetime | None
    ) -> None:
        append_table(
            filter_by_period(
                self._history.table(name), since, before, _get_arrival_time_column(name)
            ),
            self.inbox,
            name,
        )

    def streams(self) -> list[DataFrame]:
        """Return a streaming DataFrame for each replayed table."""
        return [
            read_stream(self._history.spark, self.inbox, name, bounded=not self._whole)
            for name in self._names
        ]

    def catch_up(self, store: Store, *jobs: Callable[..., StreamingQuery]) -> None:
        """Run each ``job(*streams, store)`` from its checkpoint until it has processed all available files."""
        await_all(
            *[job(*self.streams(), store, every=TRIGGER_AVAILABLE_NOW) for job in jobs]
        )

    def run(self, store: Store, *jobs: Callable[..., StreamingQuery]) -> Store:
        """Replay the full history, stopping and restarting the jobs between chunks."""
        for _ in self.deliveries():
            self.catch_up(store, *jobs)
        return store
