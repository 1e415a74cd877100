"""Passages that several documents share, by sparse suffix arrays.

A suffix array of all words of a corpus would be many times its size. Only suffixes that start at
minimisers are kept: from every stretch of word groups the one with the least hash. Two copies of
a passage choose the same places, whatever surrounds them.

1. Suffixes whose first words occur once are dropped.
2. The others carry the words around them and are sorted over the whole cluster, by what follows
   and once more by what precedes. Equal passages become neighbours. Long runs of equal
   suffixes are spread over many tasks, since the sort key goes on to the document.
3. Each suffix is compared with its nearest ones of other documents and extended word by word to
   both sides. It marks a passage if the two together reach the least length.
4. A nearer neighbour can hide a partner that shares less on one side and more on the other. The
   two orders also tell how many words any other document shares after a suffix, and how many
   before it. Only stretches of the least length within both that step 3 left open are hashed, and
   so are those that may equal them. Any two equal stretches choose a common suffix, so none is
   missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tavola.llm.words import mix, window_hashes, word_hashes
from tavola.session import fresh_path, work_dir

LEAST = 50
GROUP = 20
# A passage of LEAST words holds this many groups, so at least one of them is chosen.
STRETCH = LEAST - GROUP + 1
REACH = LEAST - GROUP
_BLOCK = 1 << 16


def minimisers(groups: np.ndarray, stretch: int = STRETCH) -> np.ndarray:
    """Places with the least hash of some ``stretch`` consecutive groups; the first of equal ones."""
    if not len(groups):
        return np.empty(0, np.int64)
    stretch, places = min(stretch, len(groups)), []
    for at in range(0, len(groups) - stretch + 1, _BLOCK - stretch + 1):
        # A hash gives its lowest bits to its place, so the least value also tells where it is.
        block = groups[at:at + _BLOCK]
        least, width = block & ~np.uint64(_BLOCK - 1) | np.arange(len(block), dtype=np.uint64), 1
        while width < stretch:
            step = min(width, stretch - width)
            least, width = np.minimum(least[:-step], least[step:]), width + step
        places.append((least & np.uint64(_BLOCK - 1)).astype(np.int64) + at)
    return np.unique(np.concatenate(places))


def _groups(hashes: np.ndarray) -> np.ndarray:
    return window_hashes(hashes, GROUP) if len(hashes) >= LEAST else np.empty(0, np.uint64)


def _suffixes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The places of all retained suffixes, with the hash of their first words."""
    for batch in batches:
        for at in range(0, len(batch), 500):
            part = batch.iloc[at:at + 500]
            places, starts = [], []
            for text in part["text"]:
                groups = _groups(word_hashes(text))
                places.append(minimisers(groups))
                starts.append(groups[places[-1]].view(np.int64))
            yield pd.DataFrame({"doc_id": np.repeat(part["doc_id"].to_numpy(), list(map(len, places))),
                                "place": np.concatenate(places), "start": np.concatenate(starts)})


def _with_context(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Add the words after each suffix's first ones, and those before it, nearest first."""
    for batch in batches:
        for at in range(0, len(batch), 100):
            found = []
            for doc_id, text, places in zip(*(batch[c][at:at + 100] for c in ("doc_id", "text", "places"))):
                hashes = word_hashes(text)
                # Big-endian bytes sort like the numbers. Zero stands for the text's ends.
                words = np.zeros(len(hashes) + 2 * REACH, ">u4")
                words[REACH:len(words) - REACH] = np.maximum(hashes >> np.uint64(32), 1)
                places = np.sort(np.asarray(places, np.int64))
                starts = window_hashes(hashes, GROUP)[places].view(np.int64)
                found += [(start, doc_id, p, words[p + GROUP + REACH:p + GROUP + 2 * REACH].tobytes(), words[p:p + REACH][::-1].tobytes())
                          for start, p in zip(starts.tolist(), places.tolist())]
            yield pd.DataFrame(found, columns=["start", "doc_id", "place", "after", "before"])


def _shared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Number of equal words at the beginning of each pair of rows; ends of texts equal nothing."""
    return np.cumprod((a == b) & (a != 0), axis=1).sum(axis=1)


def _bits(low: np.ndarray | int, high: np.ndarray | int) -> np.ndarray:
    """Numbers with the bits from ``low`` to ``high`` set; none if ``high`` is less."""
    return np.maximum((np.int64(1) << (np.int64(1) + high)) - (np.int64(1) << np.asarray(low, np.int64)), 0)


def _runs(rows: pd.DataFrame) -> np.ndarray:
    """Where suffixes of another document or with other first words begin, and the end."""
    start, doc_id = rows["start"].to_numpy(), rows["doc_id"].to_numpy()
    return np.concatenate([[0], np.flatnonzero((start[1:] != start[:-1]) | (doc_id[1:] != doc_id[:-1])) + 1, [len(rows)]])


# Bit k of a set of stretches stands for the LEAST words that begin k words before the suffix.
MARKS = "start long, doc_id long, place long, possible long, found long"
SUFFIX = "start long, doc_id long, place long, after binary, before binary"


def _compare(rows: pd.DataFrame, order: str) -> pd.DataFrame:
    """Compare sorted suffixes with the nearest ones of other documents on either side.

    ``found`` are the stretches shared with those, ``possible`` the ones that any other document can
    share, as far as the words in ``order`` ("after" or "before") tell. Where several suffixes of a
    document stand at an end of the rows, what lies beyond is unknown to them, so all is possible.

    Of suffixes in which all words are equal, those between the first and the last have nothing left
    to find, and others find the same words in those two. So nothing is possible for them.
    """
    words = lambda column: np.frombuffer(b"".join(rows[column]), ">u4").reshape(len(rows), REACH)
    after, before, start, breaks = words("after"), words("before"), rows["start"].to_numpy(), _runs(rows)
    run = np.repeat(np.arange(len(breaks) - 1), np.diff(breaks))
    found, most = np.zeros(len(rows), np.int64), np.full(len(rows), -1)
    for other in (breaks[run] - 1, breaks[run + 1]):
        inside = (other >= 0) & (other < len(rows))
        most[~inside & (np.diff(breaks)[run] > 1)] = REACH
        own = np.flatnonzero(inside)
        own = own[start[own] == start[other[own]]]
        left, right = _shared(before[own], before[other[own]]), _shared(after[own], after[other[own]])
        found[own] |= _bits(REACH - right, left)
        most[own] = np.maximum(most[own], right if order == "after" else left)
    possible = _bits(REACH - most, REACH) if order == "after" else _bits(0, most)
    equal = (start[1:] == start[:-1]) & (after[1:] == after[:-1]).all(axis=1) & (before[1:] == before[:-1]).all(axis=1)
    between = np.append(False, equal) & np.append(equal, False)
    possible[between & (found == _bits(0, REACH))] = 0
    return rows[["start", "doc_id", "place"]].assign(possible=possible, found=found)


def _neighbours(batches: Iterator[pd.DataFrame], order: str) -> Iterator[pd.DataFrame]:
    """Compare the suffixes of one sorted partition, holding back only the last run of each batch."""
    held, done = [], 0
    for batch in batches:
        if not len(batch):
            continue
        held.append(batch)
        if len(held) > 1 and len(_runs(pd.concat([held[-2].iloc[-1:], batch]))) == 2:
            continue  # The run goes on through the whole batch.
        rows = pd.concat(held, ignore_index=True)
        last = int(_runs(rows)[-2])
        if last:
            yield _compare(rows, order).iloc[done:last]
            # The suffix before the run stays as its neighbour.
            rows, done = rows.iloc[last - 1:], 1
        held = [rows]
    if held:
        yield _compare(pd.concat(held, ignore_index=True), order).iloc[done:]


def _with_ends(batches: Iterator[pd.DataFrame], order: str) -> Iterator[pd.DataFrame]:
    """The marks of one sorted partition, and its first and last suffix with their words."""
    ends = []

    def watched() -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                ends[:] = [ends[0] if ends else batch.iloc[:1], batch.iloc[-1:]]
                yield batch

    for marks in _neighbours(watched(), order):
        yield marks.assign(after=None, before=None)
    if ends:
        yield pd.concat(ends).drop_duplicates(["doc_id", "place"]).assign(possible=0, found=0)[_COLUMNS]


def _across(batches: Iterator[pd.DataFrame], order: str) -> Iterator[pd.DataFrame]:
    """Compare the first and last suffixes of all partitions, in order, with each other."""
    rows = [batch for batch in batches if len(batch)]
    if rows:
        rows = pd.concat(rows, ignore_index=True)
        marks, breaks = _compare(rows, order), _runs(rows)
        # A document's run that goes on over a border has neighbours that are not among these.
        yield marks.assign(possible=marks["possible"].where(np.repeat(np.diff(breaks), np.diff(breaks)) == 1, int(_bits(0, REACH))))


_COLUMNS = [column.split()[0] for column in f"{MARKS}, after binary, before binary".split(", ")]


def _marks(suffixes: DataFrame, order: str) -> DataFrame:
    """The marks of all suffixes in one order; those at the borders of partitions have two rows."""
    keys = ["start", order, "before" if order == "after" else "after", "doc_id", "place"]
    marks = _written(suffixes.repartitionByRange(*keys).sortWithinPartitions(*keys)
                     .mapInPandas(lambda batches: _with_ends(batches, order), f"{MARKS}, after binary, before binary"), f"marks-{order}")
    # Two suffixes for each partition: few enough for one task.
    borders = (marks.where("after is not null").select("start", "doc_id", "place", "after", "before").coalesce(1)
               .sortWithinPartitions(*keys).mapInPandas(lambda batches: _across(batches, order), MARKS))
    both = marks.where("after is null").select(borders.columns).union(borders)
    return both.select("start", "doc_id", "place", "found", *[
        (F.col("possible") if order == side else F.lit(0).cast("long")).alias(f"possible_{side}") for side in ("after", "before")])


def _beginnings(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the first 0, 1, ... words of each row, and whether the text has so many."""
    hashes = np.ones((len(words), REACH + 1), np.uint64)
    for k in range(REACH):
        hashes[:, k + 1] = mix(hashes[:, k] + words[:, k])
    return hashes, np.cumprod(np.pad(words != 0, ((0, 0), (1, 0)), constant_values=True), axis=1).astype(bool)


def _stretches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The ``asked`` stretches of each suffix with a hash of their words, and whether they are ``open``."""
    for batch in batches:
        for at in range(0, len(batch), 5000):
            rows = batch.iloc[at:at + 5000]
            words = lambda column: np.frombuffer(b"".join(rows[column]), ">u4").reshape(len(rows), REACH).astype(np.uint64)
            (before, has_before), (after, has_after) = _beginnings(words("before")), _beginnings(words("after"))
            column = lambda name: rows[name].to_numpy(np.int64)[:, None]
            # Column k has k words before the suffix and REACH - k after its first ones.
            k = np.arange(REACH + 1)
            keys = mix(mix(column("start").view(np.uint64) + before) + after[:, ::-1])
            asked = has_before & has_after[:, ::-1] & (column("asked") >> k & 1 == 1)
            doc_id = np.broadcast_to(column("doc_id"), asked.shape)
            yield pd.DataFrame({"key": keys[asked].view(np.int64), "doc_id": doc_id[asked], "first": (column("place") - k)[asked],
                                "open": (column("open") >> k & 1 == 1)[asked]})


def _written(table: DataFrame, label: str) -> DataFrame:
    """The table, written and read again, so that Spark knows its size when it plans joins."""
    path = fresh_path(table.sparkSession, label)
    table.write.parquet(path)
    return table.sparkSession.read.parquet(path)


def _hidden_passages(suffixes: DataFrame, marks: DataFrame) -> DataFrame:
    """Stretches that other documents have too, but not those nearest to their suffix."""
    unsettled = F.col("possible").bitwiseAND(F.bitwise_not("found"))
    asked = marks.where(unsettled != 0).groupBy("start").agg(F.bit_or(unsettled).alias("asked"))
    wanted = _written(marks.join(asked, "start")
                      .select("doc_id", "place", F.col("possible").bitwiseAND(F.col("asked")).alias("asked"), unsettled.alias("open"))
                      .where("asked != 0"), "asked-stretches")

    def stretches(of: DataFrame) -> DataFrame:
        return suffixes.join(of, ["doc_id", "place"]).mapInPandas(_stretches, "key long, doc_id long, first long, open boolean")

    shared = (stretches(wanted).groupBy("key").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b"), F.max("open").alias("open"))
              .where("open AND a < b").select("key"))
    return (stretches(wanted.where("open != 0").withColumn("asked", F.col("open"))).join(_written(shared, "shared-stretches"), "key")
            .select("doc_id", "first", (F.col("first") + LEAST).alias("last")))


def _found_passages(marks: DataFrame) -> DataFrame:
    """The words from the first to the last stretch found around each suffix; all of them hold the suffix's first words."""
    highest = lambda bits: F.length(F.bin(bits)) - 1
    lowest = F.col("found").bitwiseAND(-F.col("found"))
    return marks.where("found != 0").select("doc_id", (F.col("place") - highest(F.col("found"))).alias("first"),
                                            (F.col("place") - highest(lowest) + LEAST).alias("last"))


def repeated_passages(docs: DataFrame) -> DataFrame:
    """Find passages of 50 or more words that occur in more than one document.

    ``docs`` needs doc_id and text; other columns are ignored. Words are compared with A-Z
    lower-cased, whatever white space parts them. Returns for every document doc_id, n_words,
    n_repeated (words inside such passages) and passages, an array of (first, last) word numbers
    with exclusive ends, in order. Documents with equal texts share all their words, if there are
    at least 50. Shorter and null texts have no passages. Rows without a doc_id are left out. Every
    doc_id counts once; if it has several texts, with the one of least SHA-256.
    """
    work_dir(docs.sparkSession)
    n_words = F.size(F.filter(F.split(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+"), lambda w: w != "")).cast("long")
    key = F.sha2(F.coalesce("text", F.lit("")), 256)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null")
    known = (texts.groupBy("doc_id").agg(F.min(F.struct(key.alias("key"), n_words.alias("n_words"))).alias("text"))
             .select("doc_id", "text.*").checkpoint())
    # Equal texts are searched once; their first document stands for all.
    keys = known.groupBy("key").agg(F.min("doc_id").alias("leader"), F.max("doc_id").alias("other"))
    members = known.join(keys, "key").select("doc_id", "n_words", "leader", (F.col("leader") != F.col("other")).alias("copied")).checkpoint()
    # Dealt by doc_id alone, so that later joins need not move the texts again.
    single = texts.join(members.where("doc_id = leader").select("doc_id"), "doc_id").groupBy("doc_id").agg(F.min_by("text", key).alias("text"))

    places = single.mapInPandas(_suffixes, "doc_id long, place long, start long").checkpoint()
    repeated = places.groupBy("start").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b")).where("a < b").select("start")
    # Written out first, so that the join may split a passage that a large part of all rows holds.
    wanted = places.join(repeated.checkpoint(), "start").groupBy("doc_id").agg(F.collect_list("place").alias("places"))
    suffixes = single.join(wanted, "doc_id").mapInPandas(_with_context, SUFFIX).checkpoint()
    marks = _written(_marks(suffixes, "after").union(_marks(suffixes, "before")).groupBy("start", "doc_id", "place")
                     .agg(F.bit_or("possible_after").bitwiseAND(F.bit_or("possible_before")).alias("possible"), F.bit_or("found").alias("found"))
                     .where("possible != 0 or found != 0"), "suffix-marks")
    found = (_found_passages(marks).union(_hidden_passages(suffixes, marks)).distinct()
             .groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("first", "last"))).alias("spans")))
    span = "array<struct<first:bigint,last:bigint>>"
    whole = F.array(F.struct(F.lit(0).cast("long").alias("first"), F.col("n_words").alias("last")))
    passages = (F.when(F.col("copied") & (F.col("n_words") >= LEAST), whole)
                .otherwise(F.coalesce(_merged(F.col("spans")), F.array().cast(span))))
    return (members.join(found.withColumnRenamed("doc_id", "leader"), "leader", "left").select("doc_id", "n_words", passages.alias("passages"))
            .select("doc_id", "n_words", F.aggregate("passages", F.lit(0).cast("long"), lambda n, s: n + s["last"] - s["first"])
                    .alias("n_repeated"), "passages"))


def _merged(spans: Column) -> Column:
    """Join sorted spans that touch or overlap."""
    def add(done: Column, s: Column) -> Column:
        top = F.get(done, F.size(done) - 1)
        joined = F.struct(top["first"].alias("first"), F.greatest(top["last"], s["last"]).alias("last"))
        return F.when(top["last"] >= s["first"], F.concat(F.slice(done, 1, F.size(done) - 1), F.array(joined))).otherwise(
            F.concat(done, F.array(s)))
    return F.aggregate(spans, F.array().cast("array<struct<first:bigint,last:bigint>>"), add)
