"""Quality of texts: a linear classifier over hashed runs of words.

A text's features are its single tokens and pairs of neighbouring tokens, each
hashed to one of a fixed number of weights. Weights are learnt one document at a time
by the follow-the-regularised-leader rule, which keeps two numbers for each weight and
lets rare features move fast. A few learners see a share of the documents each, and
their weights are averaged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pointcluster.llm.words import groups, mix, run_hashes, text_bytes

#: At most about this many labelled documents are learnt from, and so many by one learner.
SAMPLE_DOCUMENTS, PER_LEARNER = 40_000, 5_000
#: Number of weights, as a power of two.
WEIGHT_BITS = 18
#: Learning rate, its damping, and the length of every text's feature vector.
RATE, DAMPING, LENGTH = 4.0, 1.0, 4.0
#: Weights whose sums stay below the first number are zero; the second draws all towards zero.
SPARSITY, SHRINKAGE = 0.01, 0.1

#: Bytes by kind: white space, letters and digits, marks. A token is a run of one of the last two.
_KIND = np.full(256, 2, dtype=np.int8)
_KIND[[0x20, *range(0x09, 0x0E)]] = 0
_KIND[0x30:0x3A] = _KIND[0x41:0x5B] = _KIND[0x61:0x7B] = _KIND[0x80:] = 1


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places of the weights that each text uses and by how much; text ``i`` owns ``first[i]:first[i + 1]``."""
    data, offsets = text_bytes(texts)
    kind = _KIND[data]
    begins = np.zeros(len(data) + 1, dtype=bool)
    begins[1:-1] = kind[1:] != kind[:-1]
    begins[offsets] = True
    cuts = np.flatnonzero(begins[:-1])
    solid = kind[cuts] != 0
    starts, ends = cuts[solid], np.append(cuts[1:], len(data))[: len(cuts)][solid]
    tokens = run_hashes(data, starts, ends)
    owner = np.searchsorted(offsets, starts, side="right") - 1
    same = owner[1:] == owner[:-1]
    pairs = mix(tokens[:-1] * np.uint64(3) + tokens[1:])[same]
    place = np.concatenate([tokens, pairs]) >> np.uint64(64 - WEIGHT_BITS)
    whose = np.concatenate([owner, owner[1:][same]]).astype(np.uint64)
    found, times = np.unique((whose << np.uint64(WEIGHT_BITS)) | place, return_counts=True)
    whose, amount = (found >> np.uint64(WEIGHT_BITS)).astype(np.int64), np.log1p(times)
    amount *= LENGTH / np.sqrt(np.bincount(whose, amount**2, minlength=len(texts)))[whose]
    return (found & np.uint64((1 << WEIGHT_BITS) - 1)).astype(np.int64), amount, np.searchsorted(whose, np.arange(len(texts) + 1))


class Learner:
    """Weights and what the rule keeps for them; the last one belongs to every text."""

    def __init__(self) -> None:
        self.sums, self.squares = np.zeros((1 << WEIGHT_BITS) + 1), np.zeros((1 << WEIGHT_BITS) + 1)

    def weights(self, at: np.ndarray | slice = slice(None)) -> np.ndarray:
        sums = self.sums[at]
        kept = np.sign(sums) * np.maximum(np.abs(sums) - SPARSITY, 0)
        return -kept / ((DAMPING + np.sqrt(self.squares[at])) / RATE + SHRINKAGE)

    def learn(self, at: np.ndarray, amount: np.ndarray, label: int) -> None:
        at, amount = np.append(at, -1), np.append(amount, 1.0)
        weights = self.weights(at)
        slope = (1 / (1 + np.exp(-np.clip(weights @ amount, -30, 30))) - label) * amount
        squares = self.squares[at] + slope**2
        self.sums[at] += slope - (np.sqrt(squares) - np.sqrt(self.squares[at])) / RATE * weights
        self.squares[at] = squares


def learn_quality(documents: DataFrame, labels: DataFrame, sample: int = SAMPLE_DOCUMENTS) -> np.ndarray:
    """Weights from the whole texts of labelled documents.

    ``documents`` has ``doc_id, text``, ``labels`` has ``doc_id, label`` (0 or 1; other rows are left
    out). If there are more than ``sample`` labels, about that many are picked by a hash of
    ``doc_id``, so the join and the learners' work are bounded. Null texts are empty. Without any
    labels all weights are zero.
    """
    labels = labels.where("doc_id is not null and label in (0, 1)").select("doc_id", F.col("label").cast("int").alias("label"))
    known = labels.count()
    chance = F.pmod(F.xxhash64("doc_id", F.lit("quality sample")), F.lit(1 << 30)) / (1 << 30)
    picked = labels.where(chance < sample / max(known, 1))
    learners = max(1, min(known, sample) // PER_LEARNER)
    order = F.xxhash64("doc_id", "text")
    dealt = documents.select("doc_id", "text").join(F.broadcast(picked), "doc_id").select(
        F.pmod(order, F.lit(learners)).cast("int").alias("learner"), F.shiftright(order, 8).alias("order"), "label", "text"
    )

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def learnt() -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict({"learner": pa.array([now], pa.int32()), "weights": pa.array([learner.weights()])})

        now, learner = None, Learner()
        for batch in groups(batches):
            at, amount, first = features(batch.column("text"))
            for i, (whose, label) in enumerate(zip(batch.column("learner").to_pylist(), batch.column("label").to_pylist())):
                if whose != now:
                    if now is not None:
                        yield learnt()
                    now, learner = whose, Learner()
                own = slice(first[i], first[i + 1])
                learner.learn(at[own], amount[own], label)
        if now is not None:
            yield learnt()

    found = (
        dealt.repartition(learners, "learner")
        .sortWithinPartitions("learner", "order")
        .mapInArrow(learn, "learner int, weights array<double>")
        .toArrow()
        .sort_by("learner")
    )
    weights = found["weights"].combine_chunks().flatten().to_numpy().reshape(-1, (1 << WEIGHT_BITS) + 1)
    return weights.mean(axis=0) if len(weights) else np.zeros((1 << WEIGHT_BITS) + 1)


def score_quality(documents: DataFrame, weights: np.ndarray) -> DataFrame:
    """``documents`` with ``score``, the chance from 0 to 1 that a text's label is 1.

    The whole ``text`` counts; one without tokens, or null, gets the share that such
    texts would have. A column named ``score`` is replaced, all others are kept.
    """
    shared = documents.sparkSession.sparkContext.broadcast(weights)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in groups(batches):
            at, amount, first = features(batch.column("text"))
            whose = np.repeat(np.arange(batch.num_rows), np.diff(first))
            sums = np.bincount(whose, shared.value[at] * amount, minlength=batch.num_rows) + shared.value[-1]
            columns = dict(zip(batch.schema.names, batch.columns))
            yield pa.RecordBatch.from_pydict(columns | {"score": 1 / (1 + np.exp(-np.clip(sums, -500, 500)))})

    rest = documents.drop("score")
    schema = rest.withColumn("score", F.lit(0.0)).schema
    for field in schema.fields:
        field.nullable = True
    return rest.mapInArrow(score, schema)
