"""User-supplied map and reduce steps.

User code is Python, so it runs in Python workers over Arrow batches
(``mapInPandas``); Spark still does the shuffle and the sort between the steps.

* ``apply_mapper``: a function from a line to zero or more ``(key, value)`` pairs.
* ``apply_reducer``: pairs are hash-partitioned on the key and sorted within each
  partition, so every key arrives as one contiguous run at one task; the user's
  function folds each run. The open run is carried across Arrow batches, so a
  key's values are streamed, never gathered.
* ``reduce_by_key``: an associative combine function is applied inside each map
  task first, so a hot key crosses the shuffle once per task, not once per row.
* ``pipe_through``: the same over executables reading and writing text lines.
"""

from __future__ import annotations

import os
import sys
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

# Python workers may not have this library installed: ship this module's functions
# (the example mapper and reducer, the run folding) by value with each task.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PAIR_SCHEMA = StructType([StructField("key", StringType()), StructField("value", StringType())])

Mapper = Callable[[str], Iterable[tuple[str, str]]]
Reducer = Callable[[str, Iterator[str]], Iterable[tuple[str, str]]]


def word_mapper(line: str):
    """The example mapper: strip the line, split on white space, emit (word, '1')."""
    for word in line.strip().split():
        yield word, "1"


def sum_reducer(key: str, values: Iterator[str]):
    """The example reducer: sum the values of a key read as integers."""
    yield key, str(sum(int(v) for v in values))


def apply_mapper(lines: DataFrame, mapper: Mapper, column: str = "value") -> DataFrame:
    """Run ``mapper`` on every line; one output row per emitted pair."""

    def run(batches):
        for batch in batches:
            keys, values = [], []
            for line in batch[column]:
                if line is None:
                    continue
                for k, v in mapper(line):
                    keys.append(k)
                    values.append(v)
            yield pd.DataFrame({"key": keys, "value": values}, dtype=object)

    return lines.select(column).mapInPandas(run, PAIR_SCHEMA)


def _fold_runs(batches, reducer: Reducer):
    """Fold contiguous runs of equal keys of key-sorted batches with ``reducer``."""
    pairs = (pair for batch in batches for pair in zip(batch["key"], batch["value"]))
    out = []
    for key, run in groupby(pairs, key=itemgetter(0)):
        for pair in reducer(key, (value for _, value in run)):
            out.append(pair)
            if len(out) >= 10_000:
                yield pd.DataFrame(out, columns=["key", "value"], dtype=object)
                out = []
    yield pd.DataFrame(out, columns=["key", "value"], dtype=object)


def shuffle_sorted(pairs: DataFrame, partitions: int | None = None) -> DataFrame:
    """Hash-partition pairs on the key and sort each partition by the key's bytes."""
    by_key = pairs.repartition(partitions, "key") if partitions else pairs.repartition("key")
    return by_key.sortWithinPartitions(F.col("key").cast("binary"))


def apply_reducer(pairs: DataFrame, reducer: Reducer, partitions: int | None = None) -> DataFrame:
    """Run ``reducer`` on each key's run of values; each key reaches exactly one task.

    The reducer takes a key's values one by one as they arrive, so no key has to fit into memory.
    Use ``reduce_by_key`` when the fold is associative, so that hot keys are combined before the shuffle.
    """
    return shuffle_sorted(pairs, partitions).mapInPandas(lambda b: _fold_runs(b, reducer), PAIR_SCHEMA)


def reduce_by_key(lines: DataFrame, flat_map: Callable[[str], Iterable[str]],
                  combine: Callable[[int, int], int], column: str = "value") -> DataFrame:
    """Flat-map lines to keys with value 1 and combine values per key with ``combine``.

    Each task combines its own keys first (a map-side combiner), then Spark
    shuffles one partial per key and task, and each key's partials are combined.
    """
    schema = StructType([StructField("word", StringType()), StructField("count", LongType())])

    def combine_partitions(batches):
        partial: dict = {}
        for batch in batches:
            for line in batch[column]:
                if line is None:
                    continue
                for word in flat_map(line):
                    partial[word] = combine(partial[word], 1) if word in partial else 1
        if partial:
            yield pd.DataFrame({"word": list(partial.keys()), "count": list(partial.values())})

    def combine_runs(batches):
        open_key, acc = None, None
        for batch in batches:
            out_w, out_c = [], []
            for word, count in zip(batch["word"], batch["count"]):
                if acc is not None and word != open_key:
                    out_w.append(open_key)
                    out_c.append(acc)
                    acc = None
                open_key = word
                acc = int(count) if acc is None else combine(acc, int(count))
            if out_w:
                yield pd.DataFrame({"word": out_w, "count": out_c})
        if acc is not None:
            yield pd.DataFrame({"word": [open_key], "count": [acc]})

    partials = lines.select(column).mapInPandas(combine_partitions, schema)
    ordered = partials.repartition("word").sortWithinPartitions(F.col("word").cast("binary"))
    return ordered.mapInPandas(combine_runs, schema)


def pipe_through(lines: DataFrame, script: str, column: str = "value", env: dict | None = None
                 ) -> DataFrame:
    """Stream each partition's lines through a shipped Python script; one row per output line.

    ``script`` is the file name given by ``ship_script``. Each task starts the
    script once with the worker's own interpreter, writes its lines to the
    script's standard input from a second thread and reads standard output as it
    comes, so neither side waits for the other. Lines pass as bytes, so invalid UTF-8
    stays as it is. An error while feeding the script or a non-zero exit fails the task.
    """
    extra = {"PYTHONIOENCODING": "utf-8:surrogateescape", **(env or {})}

    def run(batches):
        import subprocess
        import threading

        from pyspark import SparkFiles

        proc = subprocess.Popen([sys.executable, SparkFiles.get(script)], stdin=subprocess.PIPE,
                                stdout=subprocess.PIPE, env={**os.environ, **extra})

        failures = []

        def feed():
            try:
                with proc.stdin:
                    for batch in batches:
                        for line in batch[column]:
                            proc.stdin.write((line or b"") + b"\n")
            except Exception as error:
                failures.append(error)

        feeder = threading.Thread(target=feed, daemon=True)
        feeder.start()
        out = []
        for raw in proc.stdout:
            out.append(raw.rstrip(b"\n"))
            if len(out) >= 10_000:
                yield pd.DataFrame({"value": out}, dtype=object)
                out = []
        feeder.join()
        if failures:
            proc.kill()
            raise failures[0]
        if proc.wait() != 0:
            raise RuntimeError(f"{script} exited with status {proc.returncode}")
        if out:
            yield pd.DataFrame({"value": out}, dtype=object)

    piped = lines.select(F.col(column).cast("binary").alias(column)).mapInPandas(run, "value binary")
    return piped.select(F.col("value").cast("string").alias("value"))


def ship_script(spark: SparkSession, path: str) -> str:
    """Ship a script to every worker; returns the file name that tasks open it by."""
    spark.sparkContext.addFile(path)
    return os.path.basename(path)
