"""Spark data source for batch and streaming reads of a single feed from the paginated API.

    spark.dataSource.register(PagedFeedSource)
    spark.readStream.format("paged_feed").options(url=..., feed=..., token=...).load()

Rows use the `feed_pages` schema. Additional options are `start_offset` and the fields of
`FetchOptions`. Every action on a batch read calls the API again; use `sources.download` to land pages once.
"""

from bisect import bisect_left
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, fields, replace

from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceStreamReader,
    InputPartition,
)
from pyspark.sql.types import StructType

from pricelake.schema import FEED_PAGES
from pricelake.sources.client import (
    Fetch,
    FetchOptions,
    HttpEndpoint,
    Send,
    Stretch,
    fetch_stretch,
)


class FetchFailed(RuntimeError):
    """Raised when a request is rejected, exhausts its retries, or returns an empty page before the end of the feed."""


@dataclass(frozen=True)
class _Feed:
    name: str
    start: int
    send: Send
    options: FetchOptions

    def fetches(
        self, start: int, stop: int, options: FetchOptions | None = None
    ) -> Iterator[Fetch]:
        for fetch in fetch_stretch(
            self.send, Stretch(self.name, start, stop, total=0), options or self.options
        ):
            yield fetch
        if fetch.outcome in ("refused", "unanswered"):
            cause = (
                f"HTTP {fetch.refusal}"
                if fetch.cause == "http_error"
                else fetch.refusal or fetch.cause
            )
            raise FetchFailed(
                f"{self.name} at offset {fetch.offset_start}: {fetch.outcome} ({cause or fetch.fetch_error})"
            )

    def length(self, min_offset: int) -> int:
        """Return the feed's end offset (at least `min_offset`), probing single records if the API reports no total.

        Probing uses exponential search followed by binary search, so it takes at most a few dozen requests.
        """
        first_fetch = self._ask_one(min_offset)
        if first_fetch.total or not first_fetch.record_count:
            return max(first_fetch.total, min_offset)
        step = 1
        while not self._is_past_the_end(min_offset + step):
            step *= 2
        offsets = range(min_offset + step + 1)
        return bisect_left(
            offsets,
            True,
            min_offset + step // 2 + 1,
            offsets[-1],
            key=self._is_past_the_end,
        )

    def _is_past_the_end(self, offset: int) -> bool:
        return not self._ask_one(offset).record_count

    def _ask_one(self, offset: int) -> Fetch:
        return list(self.fetches(offset, offset + 1, replace(self.options, workers=1)))[
            -1
        ]

    def split(self, start: int, stop: int) -> list[InputPartition]:
        """Split the offset range into page-aligned input partitions, at most one per worker."""
        pages_per_worker = -(
            -(stop - start) // (self.options.page_size * self.options.workers)
        )
        stride = max(pages_per_worker, 1) * self.options.page_size
        return [
            InputPartition((offset, min(offset + stride, stop)))
            for offset in range(start, stop, stride)
        ]

    def rows(self, partition: InputPartition | None) -> Iterator[tuple]:
        """Yield a partition's responses. Raise if they end early, since Spark would treat the full range as read."""
        for fetch in self.fetches(*partition.value) if partition else ():
            if fetch.outcome == "empty":
                raise FetchFailed(
                    f"{self.name} at offset {fetch.offset_start}: empty before its end"
                )
            fetch_id = fetch.offset_start * self.options.attempts + fetch.attempt
            request_fields = (
                fetch.feed_name,
                fetch.offset_start,
                fetch.limit_used,
                fetch.fetched_at,
            )
            yield fetch_id, *request_fields, fetch.http_status, fetch.fetch_error, fetch.body


class PagedFeedSource(DataSource):
    """The `paged_feed` data source, supporting batch and streaming reads."""

    @classmethod
    def name(cls) -> str:
        return "paged_feed"

    def schema(self) -> str:
        return FEED_PAGES.ddl

    def endpoint(self, options: FetchOptions) -> Send:
        """Return the HTTP transport. Subclasses can override this to use a different one."""
        return HttpEndpoint(
            self.options["url"], self.options.get("token", ""), options.timeout
        )

    def reader(self, schema: StructType) -> DataSourceReader:
        return _BatchReader(self._feed())

    def streamReader(self, schema: StructType) -> DataSourceStreamReader:
        return _StreamReader(self._feed())

    def _feed(self) -> _Feed:
        configured_fields = [
            field for field in fields(FetchOptions) if field.name in self.options
        ]
        options = FetchOptions(
            **{
                field.name: field.type(self.options[field.name])
                for field in configured_fields
            }
        )
        return _Feed(
            self.options["feed"],
            int(self.options.get("start_offset", 0)),
            self.endpoint(options),
            options,
        )


class _BatchReader(DataSourceReader):
    def __init__(self, feed: _Feed):
        self._feed = feed

    def partitions(self) -> Sequence[InputPartition]:
        return self._feed.split(self._feed.start, self._feed.length(self._feed.start))

    def read(self, partition: InputPartition | None) -> Iterator[tuple]:
        return self._feed.rows(partition)


class _StreamReader(DataSourceStreamReader):
    """Reads the records added to the feed since the previous micro-batch."""

    def __init__(self, feed: _Feed):
        self._feed = feed
        self._latest = feed.start

    def initialOffset(self) -> dict:
        return {"offset": self._feed.start}

    def latestOffset(self) -> dict:
        self._latest = self._feed.length(self._latest)
        return {"offset": self._latest}

    def partitions(self, start: dict, end: dict) -> Sequence[InputPartition]:
        self._latest = max(self._latest, start["offset"], end["offset"])
        return self._feed.split(start["offset"], end["offset"])

    def read(self, partition: InputPartition | None) -> Iterator[tuple]:
        return self._feed.rows(partition)
