"""Process paginated feeds whose requests arrive out of order, emitting each page once its result is final.

A page is emitted once all earlier pages have been and all attempts before its first success are known to have failed.
A feed closes when the cursor reaches an empty page or one marked as the last. Until then, missing pages may still
arrive and retries may succeed, so any other feed closes only on an explicit signal or an inactivity timeout.

State holds only minimal metadata per pending request, grouped into blocks of pages, and never response bodies. A batch
accesses only the blocks it adds to or advances through. Closing clears all blocks, and a timer later clears the cursor.
"""

import json
import sys
from collections.abc import Iterator
from datetime import timedelta

from pyspark import cloudpickle
from pyspark.sql import DataFrame, Row
from pyspark.sql.streaming.stateful_processor import (
    ExpiredTimerInfo,
    MapState,
    StatefulProcessor,
    StatefulProcessorHandle,
    TimerValues,
)

from termlake.operators.feed import BLOCK_PAGES, summarize_requests

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# How long a closed feed's state is retained so that late-arriving requests can be dropped.
CLOSED_FEED_MEMORY = timedelta(days=1)

_STEPS = "vocabulary string, page_no bigint, attempt int, pages_read bigint, end_reason string"


class _PendingPageBuffer:
    """Buffer of attempt outcomes for one feed's pending pages. Blocks are loaded lazily from the state store."""

    def __init__(self, state: MapState):
        self._state, self._blocks = state, {}

    def _block(self, page_no: int) -> dict[int, dict[int, str]]:
        block_no = page_no // BLOCK_PAGES
        if block_no not in self._blocks:
            state_value = self._state.getValue((block_no,))
            self._blocks[block_no] = (
                {page: dict(attempts) for page, attempts in json.loads(state_value[0])}
                if state_value
                else {}
            )
        return self._blocks[block_no]

    def attempts(self, page_no: int) -> dict[int, str]:
        return self._block(page_no).setdefault(page_no, {})

    def forget(self, page_no: int) -> None:
        del self._block(page_no)[page_no]
        if (page_no + 1) % BLOCK_PAGES == 0:
            del self._blocks[page_no // BLOCK_PAGES]
            self._state.removeKey((page_no // BLOCK_PAGES,))

    def save(self) -> None:
        for block_no, pages in self._blocks.items():
            entries = [
                (page, list(attempts.items())) for page, attempts in pages.items()
            ]
            self._state.updateValue((block_no,), (json.dumps(entries),))


class _FeedProcessor(StatefulProcessor):
    def __init__(self, silence: timedelta | None):
        self._silence = silence

    def init(self, handle: StatefulProcessorHandle) -> None:
        self._handle = handle
        self._cursor = handle.getValueState(
            "cursor", "next_page bigint, closed boolean"
        )
        self._waiting = handle.getMapState("waiting", "block bigint", "pages string")

    def handleInputRows(
        self, key: tuple, rows: Iterator[Row], timerValues: TimerValues
    ) -> Iterator[Row]:
        next_page, is_closed = self._cursor.get() or (0, False)
        if is_closed:
            return
        pages = _PendingPageBuffer(self._waiting)
        force_close = False
        for row in rows:
            if row.page_no is None:
                force_close = True
            elif row.page_no >= next_page:
                pages.attempts(row.page_no)[row.attempt] = row.outcome
        yield from self._read_on(key[0], next_page, pages, force_close, timerValues)

    def handleExpiredTimer(
        self, key: tuple, timerValues: TimerValues, expiredTimerInfo: ExpiredTimerInfo
    ) -> Iterator[Row]:
        next_page, is_closed = self._cursor.get() or (0, True)
        if is_closed:
            self._cursor.clear()
        else:
            yield from self._read_on(
                key[0], next_page, _PendingPageBuffer(self._waiting), True, timerValues
            )

    def _read_on(
        self,
        vocabulary: str,
        next_page: int,
        pages: _PendingPageBuffer,
        force_close: bool,
        timer_values: TimerValues,
    ) -> Iterator[Row]:
        end_reason = None
        while not end_reason:
            attempts = pages.attempts(next_page)
            first_success = min(
                (
                    attempt
                    for attempt, outcome in attempts.items()
                    if outcome != "failed"
                ),
                default=None,
            )
            if not force_close and (
                first_success is None
                or any(attempt not in attempts for attempt in range(1, first_success))
            ):
                break
            outcome = attempts.get(first_success, "failed" if attempts else "absent")
            if outcome in ("ok", "last_page"):
                yield Row(
                    vocabulary=vocabulary,
                    page_no=next_page,
                    attempt=first_success,
                    pages_read=None,
                    end_reason=None,
                )
                pages.forget(next_page)
                next_page += 1
            end_reason = None if outcome == "ok" else outcome

        self._cursor.update((next_page, bool(end_reason)))
        if end_reason:
            self._waiting.clear()
        else:
            pages.save()
        self._wake_after(
            CLOSED_FEED_MEMORY if end_reason else self._silence, timer_values
        )
        yield Row(
            vocabulary=vocabulary,
            page_no=None,
            attempt=None,
            pages_read=next_page,
            end_reason=end_reason,
        )

    def _wake_after(self, delay: timedelta | None, timer_values: TimerValues) -> None:
        for expiry_ms in list(self._handle.listTimers()):
            self._handle.deleteTimer(expiry_ms)
        if delay is not None:
            self._handle.registerTimer(
                timer_values.getCurrentProcessingTimeInMs()
                + delay // timedelta(milliseconds=1)
            )

    def close(self) -> None:
        pass


def read_feeds(
    requests: DataFrame, close_signals: DataFrame, silence: timedelta | None = None
) -> DataFrame:
    """Convert a stream of page ``requests`` into pagination events. Requires the RocksDB state store.

    Each event either identifies the accepted ``attempt`` for a ``page_no``, or reports a feed's ``pages_read`` and,
    once closed, its ``end_reason``. A feed also closes when its ``vocabulary`` appears in the ``close_signals``
    stream, or when the ``silence`` inactivity timeout expires.
    """
    outcome_expr = """CASE WHEN answer_attempt IS NULL THEN 'failed' WHEN term_count = 0 THEN 'empty'
                      WHEN total_pages > 0 AND page_number >= total_pages - 1 THEN 'last_page' ELSE 'ok' END"""
    outcomes_df = summarize_requests(requests).selectExpr(
        "vocabulary", "page_no", "attempt", f"{outcome_expr} AS outcome"
    )
    grouped_by_feed = outcomes_df.unionByName(
        close_signals.select("vocabulary"), allowMissingColumns=True
    ).groupBy("vocabulary")
    return grouped_by_feed.transformWithState(
        _FeedProcessor(silence), _STEPS, "Append", "ProcessingTime"
    )
