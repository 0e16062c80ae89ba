"""Word vectors learned from the words around each word.

Words are alike when they stand near the same words. The table of how often
each word stands near each other one, less what chance would bring, is never
built: its main directions are found by going over the comments a few times,
each time summing the vectors of every word's neighbours. The sums do not
depend on how comments are dealt to tasks.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordstats.storage import materialize

# Neighbours stand at most so far away (an odd number); the nearest weighs most.
WINDOW = 5
# Times that the comments are gone over for the directions, and directions followed each time.
ROUNDS = 6
WIDTH = 16
# Places summed at a time, or as many as there are words if these are more.
STEP = 1 << 15


def number_words(comments: DataFrame, words: list[str]) -> DataFrame:
    """Each comment's ``tokens`` as places in ``words`` (column ``ids``); other words are left out."""
    known = comments.sparkSession.sparkContext.broadcast(words)

    def number(batches):
        import pyarrow as pa
        import pyarrow.compute as pc

        for batch in batches:
            tokens = batch.column(0)
            ids = pc.index_in(tokens.flatten(), pa.array(known.value, tokens.type.value_type))
            kept = np.concatenate([[0], np.cumsum(ids.is_valid().to_numpy(zero_copy_only=False))])
            ends = kept[tokens.offsets.to_numpy() - tokens.offsets[0].as_py()]
            yield pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(pa.array(ends, pa.int32()), ids.drop_null())], ["ids"])

    return comments.select("tokens").mapInArrow(number, "ids array<int>")


def spaced(ids: np.ndarray, ends: np.ndarray, blank: int) -> np.ndarray:
    """The comments' ids in one row, with a window of ``blank`` before, between and after them."""
    comment = np.repeat(np.arange(1, len(ends)), np.diff(ends))
    row = np.full(len(ids) + WINDOW * len(ends), blank, dtype=np.int64)
    row[np.arange(len(ids)) + WINDOW * comment] = ids
    return row


def long_rows(batches, blank: int):
    """The comments of all ``batches`` in rows of about ``STEP`` places, which overlap where a comment is cut."""
    held, places, step = [], 0, max(STEP, blank)
    for batch in batches:
        comments = batch.column(0)
        ends = comments.offsets.to_numpy()
        held.append(spaced(comments.flatten().to_numpy(), ends - ends[0], blank))
        places += len(held[-1])
        if places >= step:
            row = np.concatenate(held)
            for first in range(0, len(row) - 2 * WINDOW, step):
                yield row[first : first + step + 2 * WINDOW]
            held, places = [], 0
    if held:
        yield np.concatenate(held)


def sum_window(values: np.ndarray) -> np.ndarray:
    """Sums of each ``WINDOW`` + 1 values in a row."""
    pairs, size = values[:-1] + values[1:], len(values) - WINDOW
    total = pairs[:size].copy()
    for i in range(2, WINDOW, 2):
        total += pairs[i : i + size]
    return total


def sum_neighbours(numbered: DataFrame, vectors: np.ndarray, tasks: int) -> np.ndarray:
    """For each word, the weighted sum of its neighbours' ``vectors`` over all places where it stands.

    Weights fall evenly from 1 to nothing beyond the window. Summing windows of
    window sums gives these weights, and the place itself the largest, which is
    taken off again. One dimension is summed at a time.
    """
    n, width = vectors.shape
    shared = numbered.sparkSession.sparkContext.broadcast(np.vstack([vectors, np.zeros(width)]).T.astype(np.float32))

    def add_places(batches):
        import pyarrow as pa

        near = shared.value
        sums, times = np.zeros(near.shape), np.zeros(n + 1)
        for row in long_rows(batches, n):
            here = row[WINDOW:-WINDOW]
            times += np.bincount(here, minlength=n + 1)
            for values, total in zip(near, sums):
                around = sum_window(sum_window(values.astype(np.float64).take(row, mode="clip")))
                total += np.bincount(here, around, minlength=n + 1)
        for i, total in enumerate(sums):
            part = ((total - (WINDOW + 1) * times * near[i]) / WINDOW)[:n]
            yield pa.RecordBatch.from_pydict({"dimension": pa.array([i], pa.int32()), "sums": [part.tobytes()]})

    def add_tasks(parts: pd.DataFrame) -> pd.DataFrame:
        whole = sum(np.frombuffer(s) for s in parts["sums"])
        return pd.DataFrame({"dimension": parts["dimension"].iloc[:1], "sums": [whole.tobytes()]})

    schema = "dimension int, sums binary"
    added = numbered.coalesce(tasks).mapInArrow(add_places, schema).groupBy("dimension").applyInPandas(add_tasks, schema)
    dimensions = sorted(added.collect(), key=lambda r: r.dimension)
    shared.unpersist()
    return np.stack([np.frombuffer(r.sums) for r in dimensions], axis=1)


def orthonormal(columns: np.ndarray, whole: float | None = None) -> np.ndarray:
    """Orthonormal columns that span the same space, and zeros where it has fewer dimensions.

    Squared lengths far below ``whole``, by default the largest, are rounding errors.
    """
    sizes, turn = np.linalg.eigh(columns.T @ columns)
    kept = sizes > 1e-10 * (sizes[-1] if whole is None else whole)
    return columns @ (turn * np.where(kept, 1 / np.sqrt(np.where(kept, sizes, 1)), 0))


def main_directions(numbered: DataFrame, n: int, size: int, tasks: int, seed: int) -> np.ndarray:
    """Vectors of the ``n`` words: the mean of their neighbours' directions, less that of all words.

    Each round follows what the one before led to, apart from directions
    already followed. The main ones are picked from all rounds together.
    """
    met = sum_neighbours(numbered, np.ones((n, 1)), tasks)
    if not met.any():
        return np.zeros((n, size))
    # The mean is added so that a few rare words which only stand together do not take a direction for themselves.
    scale = 1 / np.sqrt(met + met.mean())
    width = max(WIDTH, -(-size // ROUNDS))
    followed, led_to = np.empty((n, 0)), np.empty((n, 0))
    found = np.random.default_rng(seed).normal(size=(n, width))
    for _ in range(ROUNDS):
        basis = orthonormal(found)
        for _ in range(2):  # once leaves rounding errors
            basis = orthonormal(basis - followed @ (followed.T @ basis), 1.0)
        beyond_chance = sum_neighbours(numbered, scale * basis, tasks) - met * ((met * scale).T @ basis / met.sum())
        found = scale * beyond_chance
        followed, led_to = np.hstack([followed, basis]), np.hstack([led_to, found])
    among = followed.T @ led_to
    weights, turn = np.linalg.eigh((among + among.T) / 2)
    strongest = np.argsort(-np.abs(weights), kind="stable")[:size]
    return np.sqrt(met.mean()) * (led_to @ turn[:, strongest]) / scale / np.where(met > 0, met, 1)


def learn_word_vectors(comments: DataFrame, size: int, min_count: int, seed: int) -> DataFrame:
    """``word`` and ``vector`` of all words that ``comments`` (column ``tokens``) hold ``min_count`` times."""
    import pyarrow as pa

    spark, schema = comments.sparkSession, "word string, vector array<double>"
    found = comments.select(F.explode("tokens").alias("word")).groupBy("word").count().where(F.col("count") >= min_count)
    words = found.toPandas().sort_values(["count", "word"], ascending=[False, True])["word"].tolist()
    if not words:
        return spark.createDataFrame([], schema)
    tasks = spark.sparkContext.defaultParallelism
    numbered = materialize(number_words(comments, words).repartition(tasks, F.rand(seed)), "numbered_words")
    vectors = main_directions(numbered, len(words), size, tasks, seed)
    entries = pa.ListArray.from_arrays(pa.array(range(0, vectors.size + 1, size), pa.int32()), pa.array(vectors.ravel()))
    return spark.createDataFrame(pa.table({"word": words, "vector": entries}), schema)
