"""Text quality by a small convolutional network over bytes, in numpy.

Filters look at chunks of 16 bytes, each overlapping the one before by half, from the first to
the last byte of a text. The strongest answer of every filter anywhere in the text goes into one
logistic unit, which gives the probability that the text is good.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlake.llm.words import text_bytes

WIDTH, STRIDE, EMBEDDING, FILTERS = 16, 8, 8, 32

#: Most labelled documents, and most bytes of any one of them, that the network is trained on.
TRAINING_DOCS = 3000
TRAINING_BYTES = 1 << 20

# Chunks are evaluated this many at a time.
_BLOCK = 1 << 14


def chunks(text: np.ndarray) -> np.ndarray:
    """The overlapping chunks of a text, one per row; zeros fill the last one up."""
    n = max(1, -(-(len(text) - WIDTH) // STRIDE) + 1)
    padded = np.zeros((n - 1) * STRIDE + WIDTH, np.uint8)
    padded[:len(text)] = text
    return np.lib.stride_tricks.sliding_window_view(padded, WIDTH)[::STRIDE]


class ByteNetwork:
    """Byte embedding, one layer of filters, max-pooling and a logistic unit."""

    def __init__(self, seed: int = 0) -> None:
        rng = np.random.default_rng(seed)
        self.weights = {
            "bytes": rng.normal(0, 0.5, (256, EMBEDDING)).astype(np.float32),
            "filters": rng.normal(0, 1 / np.sqrt(WIDTH * EMBEDDING), (WIDTH * EMBEDDING, FILTERS)).astype(np.float32),
            "offsets": np.zeros(FILTERS, np.float32),
            "output": rng.normal(0, 0.1, FILTERS).astype(np.float32),
            "bias": np.zeros(1, np.float32),
        }

    def strongest(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each filter's highest answer in the text, and the chunk that gave it."""
        w, pieces = self.weights, chunks(text)
        best, at = np.full(FILTERS, -np.inf, np.float32), np.zeros(FILTERS, np.int64)
        for start in range(0, len(pieces), _BLOCK):
            block = pieces[start:start + _BLOCK]
            answers = w["bytes"][block].reshape(len(block), -1) @ w["filters"] + w["offsets"]
            where = answers.argmax(axis=0)
            value = answers[where, np.arange(FILTERS)]
            at = np.where(value > best, where + start, at)
            best = np.maximum(best, value)
        return best, pieces[at]

    def score(self, text: np.ndarray) -> float:
        """Probability that the text is good."""
        best, _ = self.strongest(text)
        return float(1 / (1 + np.exp(-np.clip(np.maximum(best, 0) @ self.weights["output"] + self.weights["bias"][0], -60, 60))))

    def train(self, texts: list[np.ndarray], labels: np.ndarray, epochs: int = 8, batch: int = 32, rate: float = 0.01) -> ByteNetwork:
        """Fit by Adam steps on the cross-entropy; only the strongest chunks carry a gradient."""
        w, rng = self.weights, np.random.default_rng(1)
        first, second, steps = {k: np.zeros_like(v) for k, v in w.items()}, {k: np.zeros_like(v) for k, v in w.items()}, 0
        for _ in range(epochs):
            order = rng.permutation(len(texts))
            for at in range(0, len(order), batch):
                docs = order[at:at + batch]
                found = [self.strongest(texts[k]) for k in docs]
                best, seen = np.stack([b for b, _ in found]), np.stack([c for _, c in found])
                pooled = np.maximum(best, 0)
                off = 1 / (1 + np.exp(-np.clip(pooled @ w["output"] + w["bias"], -60, 60))) - labels[docs]
                back = (off[:, None] * w["output"] * (best > 0)).astype(np.float32)
                inputs = w["bytes"][seen].reshape(len(docs), FILTERS, -1)
                slopes = {
                    "output": off @ pooled, "bias": off.sum(keepdims=True), "offsets": back.sum(axis=0),
                    "filters": np.einsum("dfi,df->if", inputs, back), "bytes": np.zeros_like(w["bytes"])}
                np.add.at(slopes["bytes"], seen, (w["filters"].T * back[:, :, None]).reshape(*seen.shape, EMBEDDING))
                steps += 1
                for k, slope in slopes.items():
                    slope = slope / len(docs) + 1e-4 * w[k]
                    first[k] = 0.9 * first[k] + 0.1 * slope
                    second[k] = 0.999 * second[k] + 0.001 * slope ** 2
                    w[k] -= (rate * first[k] / (1 - 0.9 ** steps) / (np.sqrt(second[k] / (1 - 0.999 ** steps)) + 1e-8)).astype(np.float32)
        return self


def _score(network):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [network.value.score(text) for text in text_bytes(batch["text"])]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(scores, pa.float64())], ["doc_id", "score"])

    return score


def train_network(docs: DataFrame, labels: DataFrame) -> ByteNetwork:
    """A network fitted to at most ``TRAINING_DOCS`` labelled documents, chosen by a hash of their id."""
    known = labels.filter("quality IS NOT NULL AND doc_id IS NOT NULL").groupBy("doc_id").agg(F.max("quality").alias("quality"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_DOCS)
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").filter(F.octet_length("text") <= TRAINING_BYTES).toArrow()
    rows = rows.sort_by("doc_id").combine_chunks()
    texts = [t for batch in rows.to_batches() for t in text_bytes(batch["text"])]
    return ByteNetwork().train(texts, rows["quality"].to_numpy().astype(np.float32))


def quality_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every text's quality with a network learned from ``labels`` (``doc_id``, ``quality`` 0 or 1).

    Documents whose identifier has a CRC-32 that leaves 1 when divided by three are held out of
    training. Returns one row per input row: ``doc_id``, ``held_out``, ``score`` (0 to 1) and
    ``predicted`` (1 from 0.5 on). A null text scores as an empty one. Of several labels for a document
    the highest counts. Without labels every score is near one half. Nothing but the text enters
    a score.
    """
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 3 == 1
    network = docs.sparkSession.sparkContext.broadcast(train_network(docs, labels.filter(~held_out)))
    doc_id = docs.schema["doc_id"].dataType.simpleString()
    scored = docs.select("doc_id", "text").mapInArrow(_score(network), f"doc_id {doc_id}, score double")
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
