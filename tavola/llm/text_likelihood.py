"""How likely documents are under models learned from the corpus itself.

Two models learn from the training part of the documents: word frequencies, counted over all of
its words, and a causal self-attention model over subword ids. The latter is trained where the
data lies: every task improves the current weights on its own share of lessons, and the results
are averaged after each round. The lessons are all windows of all training documents, from first
id to end, each used in one round.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tavola.llm import attention_model as A
from tavola.llm.byte_bpe import read_ranks
from tavola.llm.subwords import Subwords, slices
from tavola.llm.words import word_hashes
from tavola.session import work_dir

# All lessons are dealt over so many rounds; the tasks' weights are averaged after each.
ROUNDS = 3
RATE = 0.01
# Lessons that a task shuffles and learns from at a time, so that memory does not grow with its share.
SHUFFLED = 1 << 16
# Words with at least this share of all tokens go to every task: at most 1 / SHARE words.
SHARE = 1e-5
_END = np.array([0], np.uint64)


def _tokens(text: str | None) -> np.ndarray:
    """Hashes of a text's words and then of its end."""
    return np.concatenate([word_hashes(text), _END]).view(np.int64)


def _counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for at in range(0, len(batch), 2000):
            tokens, n = np.unique(np.concatenate([_tokens(t) for t in batch["text"][at:at + 2000]]), return_counts=True)
            yield pd.DataFrame({"token": tokens, "n": n})


def word_scores(docs: DataFrame) -> DataFrame:
    """Add n_tokens, n_known, train_tokens and base_score to ``docs`` (row, text, held_out), without the text.

    ``row`` identifies a row's content; equal rows give one row. Frequent words are looked up in
    each task, and the others, none of which is frequent enough to crowd a task, by a join.
    """
    counts = (docs.where("NOT held_out").select("text").mapInPandas(_counts, "token long, n long")
              .groupBy("token").agg(F.sum("n").alias("n")).checkpoint())
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    low = math.log10(total + 0.5 * (distinct + 1))
    frequent = counts.where(F.col("n") >= max(1.0, total * SHARE)).orderBy("token").toPandas()
    known, known_n = frequent["token"].to_numpy(np.int64), frequent["n"].to_numpy(np.float64)
    held = docs.sparkSession.sparkContext.broadcast((known, np.log10(known_n + 0.5) - low))

    def look_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known, scores = held.value
        for batch in batches:
            rows = []
            for text in batch["text"]:
                tokens, n = np.unique(_tokens(text), return_counts=True)
                at = np.minimum(np.searchsorted(known, tokens), max(0, len(known) - 1))
                hit = known[at] == tokens if len(known) else np.zeros(len(tokens), bool)
                rows.append((int(n.sum()), int(n[hit].sum()), float(n[hit] @ scores[at[hit]]) if hit.any() else 0.0, tokens[~hit], n[~hit]))
            yield pd.DataFrame({"row": batch["row"], **dict(zip(["n_tokens", "n_known", "score", "tokens", "counts"], map(list, zip(*rows))))})

    looked_up = docs.select("row", "text").mapInPandas(
        look_up, "row long, n_tokens long, n_known long, score double, tokens array<long>, counts array<int>").checkpoint()
    rare = (looked_up.select("row", F.explode(F.arrays_zip("tokens", "counts")).alias("t"))
            .select("row", F.col("t.tokens").alias("token"), F.col("t.counts").alias("times"))
            .join(counts, "token", "left")
            .select("row", F.lit(0).cast("long").alias("n_tokens"), F.when(F.col("n") > 0, F.col("times")).otherwise(0).cast("long").alias("n_known"),
                    (F.col("times") * (F.log10(F.coalesce("n", F.lit(0)) + 0.5) - low)).alias("score"), F.lit(0).alias("copies")))
    return (looked_up.select("row", "n_tokens", "n_known", "score", F.lit(1).alias("copies")).union(rare)
            .groupBy("row").agg(*[F.sum(c).alias(c) for c in ("n_tokens", "n_known", "score", "copies")])
            .select("row", *[(F.col(c) / F.col("copies")).cast("long").alias(c) for c in ("n_tokens", "n_known")],
                    F.lit(total).cast("long").alias("train_tokens"), (F.col("score") / F.col("copies")).alias("base_score")))


@lru_cache(maxsize=1)
def _subwords(held) -> Subwords:
    return Subwords(held.value)


def _subword_ids(encoder: Subwords, texts: pa.Array) -> pa.Array:
    """Each text's 16-bit ids and then END, as binary values."""
    ids, starts = encoder.encode(pc.ascii_lower(texts))
    ids = np.insert(ids.astype("<u2"), starts[1:], A.END)
    offsets = 2 * (starts + np.arange(len(starts)))
    return pa.Array.from_buffers(pa.binary(), len(texts), [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(ids)])


def _lesson_windows(ids: np.ndarray) -> np.ndarray:
    """Consecutive windows of a whole document, each with the id before it; the last is filled with NONE."""
    n = -(-len(ids) // A.CONTEXT)
    padded = np.full(n * A.CONTEXT + 1, A.NONE, "<u2")
    padded[0], padded[1:len(ids) + 1] = A.END, ids
    return padded[np.arange(n)[:, None] * A.CONTEXT + np.arange(A.CONTEXT + 1)]


def _lessons(batches: Iterator[pd.DataFrame], turn: int) -> Iterator[np.ndarray]:
    """The windows whose turn it is, shuffled, in groups of 64.

    A document's windows take turns from a place that its ``row`` gives, so that short ones spread too.
    """
    draw, held, n = np.random.default_rng(turn), [], 0

    def shuffled() -> Iterator[np.ndarray]:
        windows = draw.permutation(np.concatenate(held))
        return (windows[i:i + 64].astype(np.int64) for i in range(0, len(windows), 64))

    for batch in batches:
        for row, ids in zip(batch["row"], batch["ids"]):
            held.append(_lesson_windows(np.frombuffer(ids, "<u2"))[(turn - row) % ROUNDS::ROUNDS])
            n += len(held[-1])
            if n >= SHUFFLED:
                yield from shuffled()
                held, n = [], 0
    if n:
        yield from shuffled()


def _average(rows: pd.DataFrame) -> pd.DataFrame:
    total = sum(np.frombuffer(w, np.float32) * n for w, n in zip(rows["weights"], rows["n"].astype(float)))
    n = rows["n"].sum()
    return pd.DataFrame({"n": [n], "weights": [(total / n).astype(np.float32).tobytes()]})


def _id_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    total = np.zeros(A.VOCABULARY, np.int64)
    for batch in batches:
        for ids in batch["ids"]:
            total += np.bincount(np.frombuffer(ids, "<u2"), minlength=A.VOCABULARY)
    yield pd.DataFrame({"id": np.arange(A.VOCABULARY), "n": total})


def train_model(encoded: DataFrame) -> A.Weights:
    """Train on the documents of ``encoded`` (row, ids: 16-bit binary), in every task at once.

    The model starts from how frequent each id is in all of them.
    """
    counts = encoded.select("ids").mapInPandas(_id_counts, "id int, n long").groupBy("id").agg(F.sum("n").alias("n"))
    found, start = counts.toPandas(), np.zeros(A.VOCABULARY)
    start[found["id"]] = found["n"]
    spark, weights = encoded.sparkSession, A.new_weights(start)
    for turn in range(ROUNDS):
        held = spark.sparkContext.broadcast(A.pack(weights))

        def learn(batches: Iterator[pd.DataFrame], turn: int = turn, held=held) -> Iterator[pd.DataFrame]:
            n, rate = 0, RATE / (1 + turn)

            def counted() -> Iterator[np.ndarray]:
                nonlocal n
                for lesson in _lessons(batches, turn):
                    n += len(lesson)
                    yield lesson

            trained = A.train(A.unpack(held.value), counted(), rate)
            if n:
                yield pd.DataFrame({"n": [n], "weights": [A.pack(trained)]})

        results = encoded.select("row", "ids").mapInPandas(learn, "n long, weights binary")
        # Averages of sixteen groups of tasks, and then of those, so that the driver gets few.
        groups = (results.groupBy(F.pmod(F.spark_partition_id(), F.lit(16)))
                  .applyInPandas(_average, "n long, weights binary").toPandas())
        if len(groups):
            weights = A.unpack(_average(groups)["weights"][0])
    return weights


def text_likelihood(docs: DataFrame, ranks_path: str, folds: int = 5, held_fold: int = 1) -> DataFrame:
    """Score all documents under both models, which learn from those not held out.

    A document is held out if the CRC-32 of its doc_id as text leaves ``held_fold`` when divided
    by ``folds``. ``docs`` needs doc_id and text; other columns are ignored. Returns doc_id,
    held_out, n_tokens (words and one end), n_known (those seen in training), train_tokens,
    base_score (log10 by word frequency) and score (log10 by the attention model).

    A null text counts as empty and has only its end. Rows that are equal in both columns give
    one row. A row without a doc_id counts as training. ``ranks_path`` is a tiktoken rank file;
    its first ranks are the subwords.
    """
    spark = docs.sparkSession
    work_dir(spark)
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == held_fold, F.lit(False))
    docs = docs.select(F.xxhash64("doc_id", "text").alias("row"), F.col("doc_id").cast("long").alias("doc_id"), "text",
                       held_out.alias("held_out"))
    with open(ranks_path, encoding="ascii") as lines:
        held = spark.sparkContext.broadcast({token: rank for token, rank in read_ranks(lines).items() if rank < A.END})

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _subwords(held)
        for batch in batches:
            for part in slices(batch):
                yield pa.RecordBatch.from_arrays([part["row"], part["doc_id"], part["held_out"], _subword_ids(encoder, part["text"])],
                                                 ["row", "doc_id", "held_out", "ids"])

    encoded = docs.mapInArrow(encode, "row long, doc_id long, held_out boolean, ids binary").checkpoint()
    model = spark.sparkContext.broadcast(A.pack(train_model(encoded.where("NOT held_out"))))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = A.unpack(model.value)
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                scores = A.score(weights, [np.frombuffer(ids, "<u2") for ids in part["ids"].to_pylist()])
                yield pa.RecordBatch.from_arrays([part["row"], part["doc_id"], part["held_out"], pa.array(scores)],
                                                 ["row", "doc_id", "held_out", "score"])

    scored = encoded.mapInArrow(score, "row long, doc_id long, held_out boolean, score double").dropDuplicates(["row"])
    return scored.join(word_scores(docs), "row").select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")
