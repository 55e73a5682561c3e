"""Cluster vectors around centroids, finding each vector's nearest one in Walsh-Hadamard space.

The transform has only whole numbers and keeps distances, but for a constant factor. Differences are
summed from coarse to fine coefficients. A centroid whose sum so far is more than the best whole distance known
is strictly worse and drops out; the others get all coefficients. So the result is exact.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logvault.llm.common import saved, table

STEPS = (4, 12, 28)  # coefficients after which centroids are dropped
LARGEST = 1 << 24  # components beyond it could overflow the sums


def transform(rows: np.ndarray) -> np.ndarray:
    """Walsh-Hadamard transform of each row, coarse coefficients first. Squared distances grow by the row's length."""
    size = rows.shape[1]
    out, half = rows.astype(np.int64), 1
    while half < size:
        pairs = out.reshape(len(rows), -1, 2, half)
        out = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(len(rows), size)
        half *= 2
    return out[:, np.argsort(sign_changes(size), kind="stable")]


def sign_changes(size: int) -> np.ndarray:
    """How often the sign changes along each row of the Hadamard matrix: low numbers are coarse patterns."""
    numbers = np.arange(size, dtype=np.uint64)
    signs = np.bitwise_count(numbers[:, None] & numbers[None, :]) & 1
    return (signs[:, 1:] != signs[:, :-1]).sum(axis=1)


def nearest(rows: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest centroid (ties: the smaller) and squared distance to it, for each row."""
    size = rows.shape[1]
    x, c = transform(rows), transform(centroids)
    sums = ((x[:, None, :STEPS[0]] - c[None, :, :STEPS[0]]) ** 2).sum(axis=2)
    likely = sums.argmin(axis=1)
    best = ((x - c[likely]) ** 2).sum(axis=1)  # a whole distance to beat
    row, number = np.nonzero(sums <= best[:, None])
    sums = sums[row, number]
    for start, stop in zip(STEPS, (*STEPS[1:], size)):
        sums = sums + ((x[row, start:stop] - c[number, start:stop]) ** 2).sum(axis=1)
        left = sums <= best[row]
        row, number, sums = row[left], number[left], sums[left]
    order = np.lexsort((number, sums, row))
    first = order[np.r_[True, np.diff(row[order]) > 0]] if len(order) else order
    return number[first], sums[first] // size


def whole_vectors(vectors: DataFrame, size: int, scale: int) -> DataFrame:
    """``vec_id`` and ``numbers`` (components times ``scale``, rounded down) of the vectors with ``size`` finite components."""
    number = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    usable = (F.size("embedding") == size) & F.forall("embedding", lambda x: F.coalesce(F.abs(x) < F.lit(float("inf")), F.lit(False)))
    fits = F.forall("numbers", lambda x: F.abs(x) < LARGEST)
    return (vectors.where(usable).select("vec_id", number.alias("numbers"))
            .select("vec_id", F.when(fits, F.col("numbers").cast("array<int>"))
                    .otherwise(F.raise_error(F.lit(f"a component times {scale} is beyond {LARGEST}"))).alias("numbers")))


def _rows(batch: pa.RecordBatch, size: int) -> np.ndarray:
    return batch.column("numbers").flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def _sums(centroids: np.ndarray):
    """Per task and centroid: how many vectors it has and their sum."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((len(centroids), centroids.shape[1] + 1), np.int64)
        for batch in batches:
            rows = _rows(batch, centroids.shape[1])
            np.add.at(totals, nearest(rows, centroids)[0], np.c_[rows, np.ones(len(rows), np.int64)])
        cluster, place = np.nonzero(totals)
        yield pa.RecordBatch.from_pydict({"cluster": cluster, "place": place, "total": totals[cluster, place]})
    return run


def _assigned(centroids: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cluster, distance = nearest(_rows(batch, centroids.shape[1]), centroids)
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array(cluster, pa.int32()), pa.array(distance, pa.int64())],
                                             ["vec_id", "cluster", "distance"])
    return run


def cluster_vectors(vectors: DataFrame, clusters: int = 16, rounds: int = 3, size: int = 64, scale: int = 64,
                    seed: int = 1) -> tuple[DataFrame, np.ndarray]:
    """Each vector's cluster, and the centroids: ``vec_id``, ``cluster``, ``distance`` (squared), and an array with a row for each.

    ``vectors`` has ``vec_id`` and ``embedding``. Vectors with other than ``size`` components (a power of two, 32 at least), or with NULL or
    non-finite ones, are left out. Components are multiplied by ``scale`` and rounded down. The first centroids are the vectors with the
    smallest SHA-256 of ``seed:vec_id``; vectors without an id can't start a cluster. In every round each vector goes to the nearest
    centroid, the smaller number in a tie, and centroids move to the mean of their vectors, rounded down; those without any stay. Repeated
    rows count and come back as often as they stand there. With fewer vectors than ``clusters`` there are fewer centroids,
    without any there are no rows.
    """
    kept = saved(whole_vectors(vectors, size, scale), "cluster-vectors")
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    starts = kept.where("vec_id IS NOT NULL").orderBy(digest, "numbers").limit(clusters).collect()
    centroids = np.array([r["numbers"] for r in starts], np.int64).reshape(-1, size)
    if not len(centroids):
        return kept.limit(0).select("vec_id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")), centroids
    for _ in range(rounds):
        sums = (kept.select("numbers").mapInArrow(_sums(centroids), "cluster long, place long, total long")
                .groupBy("cluster", "place").agg(F.sum("total").alias("total")).collect())  # one row a component at most
        totals = np.zeros((len(centroids), size + 1), np.int64)
        for r in sums:
            totals[r["cluster"], r["place"]] = r["total"]
        full = totals[:, -1] > 0
        centroids[full] = totals[full, :-1] // totals[full, -1:]
    schema = f"vec_id {kept.schema['vec_id'].dataType.simpleString()}, cluster int, distance long"
    return kept.mapInArrow(_assigned(centroids), schema), centroids


def centroid_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clusters of the embeddings, with how far their vectors are from the centroids."""
    found, centroids = cluster_vectors(table(spark, tables_dir, "embeddings"))
    found = saved(found, "clusters-found")
    inertia = {r["cluster"]: r["inertia"] for r in found.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    digests = [hashlib.sha256(",".join(map(str, c.tolist())).encode()).hexdigest() for c in centroids]
    summary = spark.createDataFrame([(c, n, sum(inertia.values()), digests[c]) for c, n in inertia.items()],
                                    "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.join(F.broadcast(summary), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
