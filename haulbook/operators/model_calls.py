"""Call an external model from Spark executors."""

import time
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor, wait
from dataclasses import dataclass
from functools import partial
from threading import Thread
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from haulbook.schemas import STRING, schema_of
from haulbook.session import use_small_arrow_batches
from haulbook.settings import parallelism
from haulbook.storage import new_scratch_path

Request = Mapping[str, Any]

# (reply, None) on success, or (None, error message) on failure.
Outcome = tuple[str | None, str | None]

_REQUEST_BATCH_SIZE = 1000


@dataclass(frozen=True)
class Model:
    """A client for an external model service, with retry, timeout and concurrency settings.

    ``ask`` takes one request, a mapping from column name to value, and returns the reply as text. It is pickled to
    the executors and called from ``threads`` threads per task. A call that raises or exceeds ``timeout_seconds`` is
    tried up to ``attempts`` times, with exponential backoff starting at ``pause_seconds``. Jobs commit replies roughly
    every ``requests_per_commit`` requests, which limits the work lost when a run is interrupted.
    """

    ask: Callable[[Request], str]
    attempts: int = 3
    pause_seconds: float = 1.0
    threads: int = 4
    timeout_seconds: float | None = 120.0
    requests_per_commit: int = 50_000

    def reply_or_error(self, request: Request) -> Outcome:
        error = None
        for attempt in range(self.attempts):
            if attempt:
                time.sleep(self.pause_seconds * 2 ** (attempt - 1))
            try:
                reply = self._ask_in_time(request)
                if not isinstance(reply, str):
                    raise TypeError(f"expected text, got {type(reply).__name__}")
                return _sanitize_surrogates(reply), None
            except Exception as exc:
                error = _sanitize_surrogates(f"{type(exc).__name__}: {exc}")
        return None, error

    def _ask_in_time(self, request: Request) -> str:
        """Call ``ask`` with a timeout. Calls cannot be interrupted, so a hung call is abandoned in a daemon thread."""
        if self.timeout_seconds is None:
            return self.ask(request)
        future = Future()

        def send_request() -> None:
            try:
                future.set_result(self.ask(request))
            except Exception as exc:
                future.set_exception(exc)

        Thread(target=send_request, daemon=True).start()
        if wait([future], self.timeout_seconds).not_done:
            raise TimeoutError(f"no reply within {self.timeout_seconds} seconds")
        return future.result()


def _sanitize_surrogates(text: str) -> str:
    """Replace lone surrogates, which can occur when a reply is truncated mid-character."""
    return text.encode(errors="replace").decode()


def call_model(
    requests_df: DataFrame,
    client: Model,
    passthrough_cols: Sequence[str],
    request_handler: Callable[[Model, Request], Outcome] = Model.reply_or_error,
    path: str | None = None,
) -> DataFrame:
    """Send each row of ``requests_df`` to the model and return ``passthrough_cols`` plus ``reply`` and ``error``.

    A request that exhausts its retries gets a null reply and an error message, without affecting other requests.
    Replies are written eagerly to the new directory ``path`` (scratch space by default), so downstream actions never
    call the model again. ``request_handler`` returns the outcome of one request, by default in a single turn.
    """
    spark = requests_df.sparkSession
    use_small_arrow_batches(spark)
    selected_cols = list(passthrough_cols)
    batch_size = max(_REQUEST_BATCH_SIZE, client.threads)

    def process_partition(batches):
        with ThreadPoolExecutor(client.threads) as pool:
            for batch in (
                arrow_batch[start : start + batch_size]
                for arrow_batch in batches
                for start in range(0, len(arrow_batch), batch_size)
            ):
                outcomes = list(
                    pool.map(
                        partial(request_handler, client),
                        batch.to_pylist(maps_as_pydicts="strict"),
                    )
                )
                replies, errors = (
                    pa.array([outcome[i] for outcome in outcomes], pa.string())
                    for i in (0, 1)
                )
                yield batch.select(selected_cols).append_column(
                    "reply", replies
                ).append_column("error", errors)

    schema = StructType(
        [
            *requests_df.select(*selected_cols).schema,
            *schema_of(reply=STRING, error=STRING),
        ]
    )
    # Requests are small but slow, so balance partitions by row count rather than by data size.
    repartitioned_df = requests_df.repartition(parallelism(spark))
    path = path or new_scratch_path(spark, "model-replies")
    repartitioned_df.mapInArrow(process_partition, schema).write.parquet(path)
    return spark.read.schema(schema).parquet(path)
