"""Token ids of whole columns of texts, with every distinct word encoded once.

A byte-level BPE never joins a space that follows a word to that word. So texts are cut there,
equal words of a batch are numbered by Arrow, and one library call encodes all distinct words.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken

from tavola.llm.pieces import PATTERN, split_pieces

# Bytes of text that are encoded together, which bounds the memory they take.
SLICE = 16 << 20
_SPACE = r"\pZ\x09-\x0D\x1C-\x1F\x85"
# A space inside a longer run of white space. Such runs are not cut like words.
RUN = rf"[{_SPACE}] (?:[{_SPACE}]|$)"
_LEADING = rf"^[{_SPACE}]|^$"
# The library's own splitting fails on very long runs of white space, so longer words are split here.
_LONG = 1000


class Words(NamedTuple):
    """Texts as numbers of distinct words."""

    spaced: pa.Array  # Distinct words that follow a space, without it.
    first: pa.Array  # Distinct beginnings of texts, and whole texts that can't be cut; numbered on from ``spaced``.
    numbers: np.ndarray  # The words of all texts, in order.
    starts: np.ndarray  # Where each text's words start in ``numbers``, and their end.


def slices(batch: pa.RecordBatch, size: int = SLICE) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with about ``size`` bytes of text, one row at least."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False))
    at = 0
    while at < len(batch):
        end = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + size, "right")))
        yield batch.slice(at, end - at)
        at = end


def distinct_words(texts: pa.Array, uncut: str = RUN) -> Words:
    """Number the words of some texts; those that match ``uncut`` stay whole. A null text counts as empty."""
    texts = pc.fill_null(texts, "")
    runs = pc.match_substring_regex(texts, uncut)
    whole = pa.ListArray.from_arrays(pa.array(np.arange(len(texts) + 1), pa.int32()), texts)
    parts = pc.if_else(runs, whole, pc.split_pattern(texts, " "))
    starts = np.concatenate([[0], np.cumsum(pc.list_value_length(parts).to_numpy())])
    words = parts.flatten()
    first = words.take(pa.array(starts[:-1])).dictionary_encode()
    spaced = words.dictionary_encode()
    numbers = spaced.indices.to_numpy().astype(np.int64)
    numbers[starts[:-1]] = first.indices.to_numpy() + len(spaced.dictionary)
    return Words(spaced.dictionary, first.dictionary, numbers, starts)


def gathered(values: np.ndarray, sizes: np.ndarray, numbers: np.ndarray) -> np.ndarray:
    """The values of each numbered item, in order; item i holds the next ``sizes[i]`` of ``values``."""
    starts, taken = np.cumsum(sizes) - sizes, sizes[numbers]
    return values[np.repeat(starts[numbers] - np.cumsum(taken) + taken, taken) + np.arange(taken.sum())]


def ranks_of(tokenizer: str) -> dict[bytes, int]:
    """Token bytes and ids of a byte-level BPE in the JSON format of the tokenizers library.

    Its ids must follow the order of its merges, so that the least id marks the first merge.
    """
    model = json.loads(tokenizer)["model"]
    shown = [b for b in range(256) if chr(b).isprintable() and b != 32]
    letters = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(sorted(set(range(256)) - set(shown)))}
    merged = [model["vocab"]["".join(m.split(" ") if isinstance(m, str) else m)] for m in model["merges"]]
    if merged != sorted(merged):
        raise ValueError("the ids of this tokenizer don't follow its merges")
    # Special tokens hold no letters of bytes or are no result of a merge.
    kept = set(merged)
    return {bytes(letters[c] for c in token): i for token, i in model["vocab"].items() if i in kept or len(token) == 1}


class Subwords:
    """Encodes texts by token ranks, special tokens' strings like any other text."""

    def __init__(self, ranks: dict[bytes, int]):
        self.library = tiktoken.Encoding("subwords", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.sizes = np.zeros(max(ranks.values()) + 1, np.int64)
        self.sizes[list(ranks.values())] = list(map(len, ranks))

    def _encode_alone(self, word: str) -> list[int]:
        return [i for piece in split_pieces(word) for i in self.library._encode_single_piece(piece)]

    def encode_words(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all distinct words, one after the other, and the number of ids of each."""
        alone = pc.or_(pc.match_substring_regex(words.spaced, _LEADING), pc.greater(pc.binary_length(words.spaced), _LONG))
        alone = alone.to_numpy(zero_copy_only=False)
        joined = words.spaced.filter(pa.array(~alone))
        ids = self.library.encode_to_numpy(" " + pc.binary_join(pa.ListArray.from_arrays([0, len(joined)], joined), " ")[0].as_py()
                                           if len(joined) else "")
        ends = np.searchsorted(np.cumsum(self.sizes[ids]), np.cumsum(pc.binary_length(joined).to_numpy() + 1), "right")
        others = [self._encode_alone(" " + w) for w in words.spaced.filter(pa.array(alone)).to_pylist()]
        others += map(self._encode_alone, words.first.to_pylist())
        sizes = np.concatenate([np.diff(ends, prepend=0), np.fromiter(map(len, others), np.int64, len(others))])
        ids = np.concatenate([ids, np.fromiter((i for w in others for i in w), np.uint32)])
        # Back into the order of the words.
        order = np.concatenate([np.flatnonzero(~alone), np.flatnonzero(alone), len(alone) + np.arange(len(words.first))])
        place = np.argsort(order)
        return gathered(ids, sizes, place), sizes[place]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, one after the other, and where each text's ids start and the last ones end."""
        words = distinct_words(texts)
        ids, sizes = self.encode_words(words)
        ends = np.concatenate([[0], np.cumsum(sizes[words.numbers])])
        return gathered(ids, sizes, words.numbers), ends[words.starts]
