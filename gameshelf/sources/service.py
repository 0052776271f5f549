"""Response sources: the live catalog service, or a replay of recorded responses."""

import logging
import math
import time
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from contextlib import closing
from dataclasses import dataclass, replace
from functools import partial
from itertools import groupby
from typing import Protocol

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    current_timestamp,
    expr,
    isnull,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

from gameshelf.operators.listing import LAST_PAGE
from gameshelf.operators.ordering import Ordered
from gameshelf.operators.picking import keep_last
from gameshelf.schemas import RESPONSE_ORDER, to_ddl
from gameshelf.scratch import output_folder, stage, stage_with_metrics
from gameshelf.shipping import ship_package
from gameshelf.sources import folders
from gameshelf.sources.breaker import CircuitBreaker, host_of
from gameshelf.sources.http_client import HttpClient, is_final
from gameshelf.sources.journal import Journal, SharedCooldown, to_record_batches

RESPONSE_COLUMNS = {"status": "INT", "body": "STRING", "fetched_at": "TIMESTAMP"}
MAX_CONSECUTIVE_FAILURES = 25
MAX_WAIT_SECONDS = 3_600.0

# is_first flags a request's first row. put_off holds the host of a deferred, unsent request.
_BOOKKEEPING_COLUMNS = {"is_first": "BOOLEAN", "put_off": "STRING"}

log = logging.getLogger(__name__)


class Service(Protocol):
    """Interface for fetching responses to requests."""

    pages_ahead: int
    """Number of pages to prefetch for a run before its last page is known."""

    def answer(self, requests_df: DataFrame, journal_dir: str) -> Iterator[DataFrame]:
        """Fetch each request's ``url``, adding ``status``, ``body`` and ``fetched_at`` columns.

        Each attempt produces a row, with null status and body if no response was received. Rows
        are yielded in batches, and the caller must land each batch before requesting the next.
        Until then, responses that can't be reproduced are persisted under ``journal_dir``.
        """


@dataclass(frozen=True)
class RecordedService:
    """Serves the latest recorded response that matches each request on the ``key`` columns."""

    responses: DataFrame
    key: Sequence[str]
    pages_ahead: int = LAST_PAGE

    def answer(self, requests_df: DataFrame, journal_dir: str) -> Iterator[DataFrame]:
        """Left join the requests to their latest recorded responses."""
        latest_df = keep_last(self.responses, self.key, RESPONSE_ORDER)
        responses_df = latest_df.select(*self.key, "status", "body")
        joined_df = requests_df.join(responses_df.hint("merge"), list(self.key), "left")
        yield joined_df.withColumn("fetched_at", current_timestamp())


@dataclass(frozen=True)
class RecordedPages(RecordedService):
    """Replays recorded listing pages, stopping each run at its first unrecorded page."""

    key: Sequence[str] = ("run_id", "page")

    def answer(self, requests_df: DataFrame, journal_dir: str) -> Iterator[DataFrame]:
        """Replay all pages in one pass, since the last page is known without parsing any body."""
        unmatched_df = requests_df.join(
            self.responses.select(*self.key), list(self.key), "left_anti"
        )
        end_pages_df = unmatched_df.groupBy("run_id").agg(F.min("page").alias("end"))
        in_range_df = requests_df.join(end_pages_df, "run_id", "left").where(
            "end IS NULL OR page <= end"
        )
        return super().answer(in_range_df.drop("end"), journal_dir)


@dataclass
class LiveService:
    """Sends requests from ``connections`` tasks that share a ``requests_per_second`` rate limit.

    A batch of responses is yielded about every ``portion_seconds``. Until then, each connection
    journals its responses so that a retried task can resume. A cooldown imposed on one connection
    applies to all of them and is shared through ``pause_dir``.

    Every attempt counts against the ``requests_left`` quota, which is allocated to requests sorted
    by their columns. Requests beyond the quota produce no rows and are deferred to a later job.

    Requests are also deferred if their host has ``patience`` consecutive failures on a connection
    (see ``CircuitBreaker``), or if a cooldown would leave the cluster idle for more than
    ``max_wait`` seconds. Each call to ``answer`` tries these hosts again.
    """

    client: HttpClient
    requests_per_second: float = 5.0
    connections: int = 8
    requests_left: int | None = None
    pause_dir: str | None = None
    pages_ahead: int = 1
    portion_seconds: float = 600.0
    patience: int = MAX_CONSECUTIVE_FAILURES
    max_wait: float = MAX_WAIT_SECONDS

    def __post_init__(self) -> None:
        if self.patience < 1 or self.connections < 1 or self.requests_per_second <= 0:
            raise ValueError(
                "patience, connections and requests per second must be above 0"
            )

    def answer(self, requests_df: DataFrame, journal_dir: str) -> Iterator[DataFrame]:
        """Fetch in batches. Requests are partitioned once, so each batch reads only its own."""
        if self.requests_left == 0:
            return
        spark = requests_df.sparkSession
        requests_df, metrics = stage_with_metrics(requests_df, total=count("*"))
        request_count = min(metrics["total"], self.requests_left or math.inf)
        if not request_count:
            return
        self.pause_dir = folders.qualify_path(
            spark, output_folder(spark, self.pause_dir)
        )
        batch_size = math.ceil(self.requests_per_second * self.portion_seconds)
        queue_dir = output_folder(spark)
        numbered_df = _with_request_order(
            requests_df, requests_df.columns, metrics["total"]
        ).where(f"turn < {request_count}")
        batch_columns = {
            "portion": expr(f"turn div {batch_size}"),
            "turn": col("turn") % batch_size,
        }
        numbered_df.withColumns(batch_columns).write.partitionBy("portion").parquet(
            queue_dir
        )
        blocked_hosts: set[str] = set()
        for batch_id, offset in enumerate(range(0, request_count, batch_size)):
            pending_df = spark.read.schema(numbered_df.schema).parquet(
                f"{queue_dir}/portion={batch_id}"
            )
            yield from self._work_off(
                pending_df,
                min(batch_size, request_count - offset),
                journal_dir,
                blocked_hosts,
            )
            if self.requests_left == 0:
                break
        if blocked_hosts:
            log.warning(
                "left requests to a later job, as these hosts fail or pause: %s",
                blocked_hosts,
            )

    def _work_off(
        self,
        pending_df: DataFrame,
        pending_count: int,
        journal_dir: str,
        blocked_hosts: set[str],
    ) -> Iterator[DataFrame]:
        """Process a batch, reassigning unsent requests if retries exhaust a connection's quota."""
        spark = pending_df.sparkSession
        while True:
            journal = folders.OwnedFolder(
                spark, folders.qualify_path(spark, journal_dir)
            )
            attempts_df, metrics = stage_with_metrics(
                self._ask(pending_df, journal.path, frozenset(blocked_hosts)),
                sent=count_if(isnull("put_off")),
                settled=count_if("is_first"),
                hosts=collect_set("put_off"),
            )
            blocked_hosts.update(metrics["hosts"])
            if self.requests_left is not None:
                self.requests_left -= metrics["sent"]
            yield attempts_df.where("put_off IS NULL").drop(
                "turn", *_BOOKKEEPING_COLUMNS
            )
            journal.delete()
            pending_count -= metrics["settled"]
            if not pending_count or self.requests_left == 0:
                return
            unsent_df = pending_df.join(attempts_df, "turn", "left_anti").drop("turn")
            pending_df = stage(
                _with_request_order(unsent_df, unsent_df.columns, pending_count)
            )

    def _ask(
        self, requests_df: DataFrame, batch_dir: str, blocked_hosts: frozenset[str]
    ) -> DataFrame:
        """Fetch responses, distributing requests and quota round-robin across the connections."""
        ship_package(requests_df.sparkSession)
        interval = self.connections / self.requests_per_second
        max_failures = self.patience
        throttled_client = replace(
            self.client, interval=interval, max_wait=self.max_wait
        )
        num_connections = self.connections
        quota = self.requests_left
        cooldown_dir = self.pause_dir
        schema = DataType.fromDDL(
            f"{requests_df.schema.toDDL()}, {to_ddl(RESPONSE_COLUMNS | _BOOKKEEPING_COLUMNS)}"
        )
        arrow_schema = to_arrow_schema(schema)

        def fetch_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            rows = (row for batch in batches for row in batch.to_pylist())
            for connection_id, requests in groupby(
                rows, lambda row: row["turn"] % num_connections
            ):
                connection_quota = (
                    None
                    if quota is None
                    else len(range(connection_id, quota, num_connections))
                )
                journal = Journal(batch_dir, connection_id)
                breaker = CircuitBreaker(max_failures, blocked_hosts)
                with closing(
                    replace(
                        throttled_client,
                        pause=SharedCooldown(cooldown_dir, connection_id),
                    )
                ) as client:
                    attempts = replay_and_fetch(
                        client, journal, requests, connection_quota, breaker
                    )
                    yield from to_record_batches(attempts, arrow_schema)

        partitioned_df = requests_df.repartitionById(
            num_connections, expr(f"int(turn % {num_connections})")
        )
        return partitioned_df.sortWithinPartitions("turn").mapInArrow(
            fetch_partition, schema
        )


def replay_and_fetch(
    client: HttpClient,
    journal: Journal,
    requests: Iterable[dict],
    quota: int | None,
    breaker: CircuitBreaker | None = None,
) -> Iterator[dict]:
    """Yield one connection's journaled attempts, then new attempts until ``quota`` is reached.

    Journaled responses are never refetched. An attempt that was in flight when its task failed
    counts as having no response, and the request gets a replacement attempt. A request that is
    never sent because of the circuit breaker or a long cooldown yields one row with ``put_off``.
    """
    statuses = defaultdict(list)
    quota_used = 0
    breaker = breaker or CircuitBreaker()
    for entry in journal.entries():
        request_statuses = statuses[entry["turn"]]
        if "status" in entry:
            request_statuses.append(entry["status"])
            breaker.note(entry["url"], entry["status"])
        quota_used += 1
        yield entry

    def build_entry(request: dict) -> dict:
        now = time.time_ns() // 1000
        return request | {
            "fetched_at": now,
            "is_first": request["turn"] not in statuses,
        }

    def record_sent(request: dict) -> None:
        journal.note_sent(build_entry(request))

    for request in requests:
        prior_statuses = statuses.get(request["turn"], [])
        if any(map(is_final, prior_statuses)):
            continue
        url = request["url"]
        responses = client.tries(
            url, len(prior_statuses), partial(record_sent, request)
        )
        while (
            quota_used != quota
            and breaker.admits(url)
            and (response := next(responses, None))
        ):
            entry = build_entry(request) | {
                "status": response.status,
                "body": response.body,
            }
            journal.note_answered(entry)
            statuses[request["turn"]].append(response.status)
            breaker.note(url, response.status)
            quota_used += 1
            yield entry
        if quota_used != quota and request["turn"] not in statuses:
            yield build_entry(request) | {"put_off": host_of(url)}


def _with_request_order(
    requests_df: DataFrame, order_by: Sequence[str], total: int
) -> DataFrame:
    numbered_df = Ordered.by(requests_df, order_by, total=total).row_number("turn").rows
    return numbered_df.withColumn("turn", col("turn") - 1)
