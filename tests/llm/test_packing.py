"""Packing against its rules, on lengths and on encoded texts."""

import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from tavola.llm import packing

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def placed(lengths: np.ndarray, capacity: int):
    plan = packing.best_packing(np.bincount(lengths, minlength=capacity + 1), capacity)
    numbers = packing._numbered(lengths, np.zeros(capacity + 1, np.int64))
    return plan, *packing.places(plan.runs, lengths, numbers)


def check_gapless(lengths, sequence, offset, capacity):
    order = np.lexsort((offset, sequence))
    lengths, sequence, offset = lengths[order], sequence[order], offset[order]
    first = np.diff(sequence, prepend=-1) != 0
    expected = np.where(first, 0, np.roll(offset + lengths, 1))
    assert (offset == expected).all() and (offset + lengths).max() <= capacity


@pytest.mark.parametrize("low, high, waste", [(1, 2048, 1.005), (300, 700, 1.03), (690, 690, 1.5), (1500, 2047, 1.4), (2048, 2048, 1)])
def test_lengths(low, high, waste):
    lengths = np.random.default_rng(2).integers(low, high + 1, 20_000)
    plan, sequence, offset = placed(lengths, 2048)
    check_gapless(lengths, sequence, offset, 2048)
    assert len(np.unique(sequence)) == plan.sequences <= waste * lengths.sum() / 2048 + 1


def test_configurations_beat_best_fit_alone():
    # Best fit puts two of 700 together and leaves 648 open; 700 + 700 + 640 fit exactly into 2040.
    lengths = np.repeat([700, 640], [20_000, 10_000])
    plan, sequence, offset = placed(lengths, 2040)
    check_gapless(lengths, sequence, offset, 2040)
    assert plan.sequences == 10_000


def test_documents(spark):
    texts = [(1, "a short text"), (2, None), (3, ""), (4, "many words " * 900), (5, "more words " * 300), (5, "more words " * 300), (None, "no id"),
             (6, "<|endoftext|>")]
    docs = spark.createDataFrame([(i, t, 0) for i, t in texts], "doc_id long, text string, length int").repartition(3)
    pieces = packing.pack_documents(docs, TOKENIZER, capacity=256, keep_ids=True).checkpoint()
    rows = pieces.toPandas()
    check_gapless(*(rows[c].to_numpy() for c in ("length", "sequence_id", "offset")), 256)
    library = Tokenizer.from_file(TOKENIZER)
    library.encode_special_tokens = True
    for doc_id, text in texts:
        ids = np.array(library.encode(text or "", add_special_tokens=False).ids + [0], "<u4")
        own = rows[rows.doc_id.isna() if doc_id is None else rows.doc_id == doc_id].sort_values(["piece", "sequence_id"])
        if doc_id == 5:
            own = own.iloc[::2]
        assert b"".join(own.ids) == ids.tobytes() and list(own.ids_crc32) == [zlib.crc32(d) for d in own.ids]
        assert list(own.start) == list(np.cumsum(own.length) - own.length) and (own.length.iloc[1:] == 256).all()
    for sequence in packing.packed_sequences(pieces).collect():
        own = rows[rows.sequence_id == sequence["sequence_id"]].sort_values("offset")
        assert sequence["ids"] == b"".join(own.ids) and [d["offset"] for d in sequence["documents"]] == list(own.offset)


def test_no_documents(spark):
    assert packing.pack_documents(spark.createDataFrame([], "doc_id long, text string"), TOKENIZER).count() == 0
