"""Model interfaces used by jobs, and batch inference for single-node models on executors."""

import functools
import pickle
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, when

from distillframe.session import prepare_workers
from distillframe.settings import Sampling

_MAX_ROWS_WITHOUT_PROMPT = 1024


@dataclass(frozen=True)
class GenerationConfig:
    """Settings for a generation run. `max_length` limits the combined length of prompt and completion."""

    sampling: Sampling
    max_length: int
    skip_errors: bool


class Request(NamedTuple):
    """A prompt, the document it contains, and a seed that is stable across task retries."""

    prompt: str
    document: str
    seed: int


Generator = Callable[[Sequence[Request], GenerationConfig], Sequence[str]]


class Model(ABC):
    """Base class for persistable models. Subclasses are dataclasses of JSON values and DataFrames."""


class TextModel(Model):
    """A model that generates completions for prompts."""

    @abstractmethod
    def complete(
        self, prompts: DataFrame, key: str, config: GenerationConfig
    ) -> DataFrame:
        """Add `generated_text` (the prompt followed by the completion) and `error`.

        The input must have a unique `key` column, plus `prompt`, `document` and `seed`. Rows with a
        null prompt are skipped and get null in both output columns.
        """


@dataclass(frozen=True)
class TrainingRun:
    """A trained student with its row and step counts. `losses` holds the `eval_loss` at each evaluated `step`."""

    student: TextModel
    train_rows: int
    test_rows: int
    steps: int
    losses: DataFrame


class ExecutorModel(TextModel):
    """A model that fits on a single node. Subclasses implement `load`, and each worker runs its own copy.

    `batch_size` is the number of requests per call. If `tasks` is set, the input is first repartitioned
    into that many partitions. Use it for slow models where one input split would take too long.
    """

    batch_size: int = 64
    tasks: int | None = None

    @abstractmethod
    def load(self) -> Generator:
        """Load the model, once per Python worker. The returned callable gives prompt plus completion per request."""

    def complete(
        self, prompts: DataFrame, key: str, config: GenerationConfig
    ) -> DataFrame:
        prepare_workers(prompts.sparkSession)
        pickled_model = cloudpickle.dumps(self)
        batch_size = self.batch_size

        @arrow_udf("struct<generated_text: string, error: string>")
        def run_model(
            batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
        ) -> Iterator[pa.Array]:
            for requests in _batch_requests(batches, batch_size):
                valid_requests = [
                    request for request in requests if request.prompt is not None
                ]
                outputs = iter(
                    _generate_with_error_isolation(
                        _get_cached_generator(pickled_model), valid_requests, config
                    )
                    if valid_requests
                    else ()
                )
                results = [
                    (None, None) if request.prompt is None else next(outputs)
                    for request in requests
                ]
                yield pa.array(
                    results,
                    pa.struct({"generated_text": pa.string(), "error": pa.string()}),
                )

        # Only the UDF arguments are serialized to Python. Marking the UDF nondeterministic stops the
        # optimizer from duplicating it in downstream filters, which would run inference twice per row.
        document = when(col("prompt").isNotNull(), col("document"))
        result = run_model.asNondeterministic()("prompt", document, "seed")
        partitioned = prompts.repartition(self.tasks, key) if self.tasks else prompts
        return partitioned.withColumn("_result", result).select(
            *prompts.columns, "_result.*"
        )


def _batch_requests(
    batches: Iterator[tuple[pa.Array, ...]], batch_size: int
) -> Iterator[list[Request]]:
    """Group consecutive rows into batches of up to `batch_size` non-null prompts, across Arrow batch boundaries."""
    requests, num_prompts = [], 0
    for columns in batches:
        for start in range(0, len(columns[0]), batch_size):
            for request in map(
                Request,
                *(column.slice(start, batch_size).to_pylist() for column in columns),
            ):
                requests.append(request)
                num_prompts += request.prompt is not None
                if (
                    num_prompts == batch_size
                    or len(requests) - num_prompts == _MAX_ROWS_WITHOUT_PROMPT
                ):
                    yield requests
                    requests, num_prompts = [], 0
    if requests:
        yield requests


@functools.lru_cache(maxsize=1)
def _get_cached_generator(pickled_model: bytes) -> Generator:
    """Load the worker's current model and cache it across batches and tasks."""
    return pickle.loads(pickled_model).load()


def _generate_with_error_isolation(
    generator: Generator, requests: list[Request], config: GenerationConfig
) -> list[tuple[str, str | None]]:
    """Return `(text, error)` per request. With `skip_errors`, bisect a failed batch to isolate the failing rows."""
    try:
        return [
            (text, None)
            for text, _ in zip(generator(requests, config), requests, strict=True)
        ]
    except Exception as error:
        if not config.skip_errors:
            raise
        if len(requests) == 1:
            return [("", f"{type(error).__name__}: {error}")]
    mid = len(requests) // 2
    return _generate_with_error_isolation(
        generator, requests[:mid], config
    ) + _generate_with_error_isolation(generator, requests[mid:], config)
