"""Text quality scored by a small convolutional network over bytes.

Learned filters slide over the whole text in overlapping steps. Each filter's
strongest response is kept per chunk of 512 bytes; the mean and the maximum of
these over all chunks of a document give one probability. The network sees
only what kind of character each byte is, so it judges the make-up of a text,
not its words or language.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.shared import bound_batches
from vitrine.llm.wordhash import TextBatch

CHUNK = 512
WIDTH, STEP, FILTERS = 8, 4, 24
#: Labelled texts that the network is fitted on at most, picked by a hash of their key, and their longest length in characters.
FIT_ROWS, FIT_CHARACTERS = 2000, 50_000
EPOCHS, BATCH_TEXTS, RATE = 6, 50, 0.01
#: Chunks whose responses are worked out at a time.
BLOCK = 512


def _kinds() -> np.ndarray:
    """One column per kind of byte: small and capital letters, digits, spaces, line breaks, punctuation, other signs, non-ASCII."""
    kinds = np.zeros((256, 8), dtype=np.float32)
    groups = [range(97, 123), range(65, 91), range(48, 58), b" \t", b"\n\r", b".,;:'\"()-?", set(range(33, 127)), range(128, 256)]
    for column, members in enumerate(groups):
        kinds[[b for b in members if not kinds[b].any()], column] = 1
    return kinds


_KINDS = _kinds()
Model = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]


def _laid_out(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all texts, each from a new chunk and followed by an empty one, and the first chunk of each."""
    batch = TextBatch(texts)
    sizes = np.diff(batch.bounds)
    chunks = np.maximum(-(-sizes // CHUNK), 1) + 1
    first = np.concatenate(([0], np.cumsum(chunks)))
    laid = np.zeros((first[-1] + 1) * CHUNK, dtype=np.uint8)
    laid[np.arange(len(batch.data)) + np.repeat(first[:-1] * CHUNK - batch.bounds[:-1], sizes)] = batch.data
    return laid, first


def _windows(laid: np.ndarray, low: int, high: int) -> np.ndarray:
    """What the filters see in chunks ``low`` to ``high``: a row of kinds for every step. The last of a chunk reach into the next."""
    kinds = _KINDS[laid[low * CHUNK : high * CHUNK + WIDTH]]
    rows = (high - low) * CHUNK // STEP
    return np.lib.stride_tricks.as_strided(kinds, (rows, WIDTH * 8), (STEP * kinds.strides[0], kinds.strides[1]))


def _pooled(laid: np.ndarray, first: np.ndarray, filters: np.ndarray, bias: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each chunk's strongest response to each filter, and its place in the chunk."""
    best, place = [np.zeros((0, FILTERS), np.float32)], [np.zeros((0, FILTERS), np.int64)]
    for low in range(0, int(first[-1]), BLOCK):
        high = min(low + BLOCK, int(first[-1]))
        seen = (np.ascontiguousarray(_windows(laid, low, high)) @ filters).reshape(high - low, -1, FILTERS)
        best.append(np.maximum(seen.max(axis=1) + bias, 0))
        place.append(seen.argmax(axis=1))
    return np.concatenate(best), np.concatenate(place)


def _summed_up(best: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Mean and maximum over the chunks of each text, without the empty one that ends it."""
    best = best.copy()
    best[first[1:] - 1] = 0
    chunks = np.diff(first)[:, None] - 1
    return np.concatenate((np.add.reduceat(best, first[:-1]) / chunks, np.maximum.reduceat(best, first[:-1])), axis=1)


def scores(texts: pa.Array, model: Model) -> np.ndarray:
    """Probability of good quality for each text; null counts as empty."""
    filters, bias, weights, offset = model
    if not len(texts):
        return np.zeros(0)
    laid, first = _laid_out(texts)
    return 1 / (1 + np.exp(-(_summed_up(_pooled(laid, first, filters, bias)[0], first) @ weights + offset[0]).astype(np.float64)))


def fitted(texts: list[str | None], good: np.ndarray) -> Model:
    """The network trained on labelled texts by gradient descent with Adam; without texts it gives 0.5 for all."""
    random = np.random.default_rng(11)
    model = [
        random.normal(0, 0.2, (WIDTH * 8, FILTERS)).astype(np.float32), np.zeros(FILTERS, np.float32),
        random.normal(0, 0.1, 2 * FILTERS).astype(np.float32), np.zeros(1, np.float32),
    ]
    if not len(texts):
        model[2][:] = 0
    moments = [[np.zeros_like(p), np.zeros_like(p)] for p in model]
    step = 0
    for epoch in range(EPOCHS):
        order = random.permutation(len(texts))
        for begin in range(0, len(order), BATCH_TEXTS):
            chosen = order[begin : begin + BATCH_TEXTS]
            laid, first = _laid_out(pa.array([texts[i] for i in chosen], pa.string()))
            best, place = _pooled(laid, first, model[0], model[1])
            features = _summed_up(best, first)
            error = (1 / (1 + np.exp(-(features @ model[2] + model[3]))) - good[chosen]) / len(chosen)
            text_of = np.repeat(np.arange(len(chosen)), np.diff(first))
            back = error[:, None] * model[2][None, :]
            top = best == features[text_of, FILTERS:]
            down = (back[:, :FILTERS] / (np.diff(first)[:, None] - 1))[text_of] + top * back[text_of, FILTERS:]
            down *= best > 0
            down[first[1:] - 1] = 0
            chunk = np.arange(len(best))[:, None] * (CHUNK // STEP)
            seen = _windows(laid, 0, len(best))
            slopes = [
                np.stack([down[:, f] @ seen[(chunk[:, 0] + place[:, f])] for f in range(FILTERS)], axis=1), down.sum(axis=0),
                features.T @ error, error.sum(keepdims=True),
            ]
            step += 1
            rate = RATE * (1 - epoch / EPOCHS)
            for part, slope, moment in zip(model, slopes, moments):
                moment[0] += 0.1 * (slope - moment[0])
                moment[1] += 0.001 * (slope * slope - moment[1])
                part -= (rate * moment[0] / (1 - 0.9**step) / (np.sqrt(moment[1] / (1 - 0.999**step)) + 1e-8)).astype(np.float32)
    return tuple(model)


def fitted_on(documents: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", good: str = "quality") -> Model:
    """The network fitted on at most ``FIT_ROWS`` labelled documents; null labels and longer texts are passed over.

    The sample is drawn from the labels alone, so it is small enough to be sent
    to the documents, which stay where they are.
    """
    sample = labels.where(F.col(good).isNotNull()).select(key, F.col(good).cast("double").alias("good")).orderBy(F.xxhash64(key), key).limit(FIT_ROWS)
    drawn = documents.where(F.coalesce(F.length(text), F.lit(0)) <= FIT_CHARACTERS).join(F.broadcast(sample), key)
    rows = drawn.select(key, text, "good").collect()
    rows.sort(key=lambda row: (row[0], row[1] or "", row[2]))
    return fitted([row[1] for row in rows], np.array([row[2] for row in rows]))


def scored(documents: DataFrame, model: Model, text: str = "text", into: str = "score") -> DataFrame:
    """All rows and columns, and the probability of good quality in column ``into``, which replaces one of that name."""
    def arrow(texts: pa.Array) -> pa.Array:
        return pa.array(scores(texts, model), pa.float64())

    return bound_batches(documents).withColumn(into, F.arrow_udf(arrow, "double").asNondeterministic()(F.col(text)))
