"""Byte-level BPE as a finite-state transducer, and incremental decoding.

The merges (token ranks) say which pairs of tokens may stand side by side: those that the merges
leave as they are. A text's encoding is the one split into tokens whose neighbours are all
allowed. A nondeterministic transducer that guesses where tokens end therefore finds it. Here it
is made deterministic while it reads: a state holds every guess still open, and each byte gives the
last token of the text up to there. From the end backwards, these give all tokens. States hold no
tokens already read, so different words share them. States and transitions are kept, so frequent
words cost one lookup for each byte or less.
"""

from __future__ import annotations

import base64
import codecs
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from tavola.llm.batches import schema_with, with_columns
from tavola.llm.pieces import BLOCK, PieceIds
from tavola.llm.subwords import distinct_words, gathered, slices

STEPS = 200_000


class Transducer:
    """Encodes pieces of text by token ranks."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.bytes = {rank: token for token, rank in ranks.items()}
        # All pairs of tokens that make a token, and a trie of the tokens' bytes.
        self.joined: dict[int, int] = {}
        self.children: dict[int, int] = {}
        self.tokens: list[int | None] = [None]
        for token, rank in ranks.items():
            node = 0
            for i, byte in enumerate(token):
                left, right = ranks.get(token[:i]), ranks.get(token[i:])
                if left is not None and right is not None:
                    self.joined[left << 32 | right] = rank
                node = self.children.setdefault(node << 8 | byte, len(self.tokens))
                if node == len(self.tokens):
                    self.tokens.append(None)
            self.tokens[node] = rank
        self.sizes = {rank: len(token) for token, rank in ranks.items()}
        self.inner = {key >> 8 for key in self.children}
        self.halves: dict[int, tuple[int, int] | None] = {}
        self._forget()

    def _forget(self) -> None:
        # A state is a tuple of open guesses: (place in the trie, last token).
        self.states = [((0, None),)]
        self.numbers = {self.states[0]: 0}
        self.steps: dict[int, tuple[int, int]] = {}
        self.neighbours: dict[int, bool] = {}

    def _last_merge(self, token: int) -> tuple[int, int] | None:
        """The two tokens whose merge makes a token; null for single bytes.

        A token that merging its bytes by rank doesn't give is paired with itself.
        """
        text = self.bytes[token]
        parts, last = [self.ranks[text[i:i + 1]] for i in range(len(text))], None
        while len(parts) > 1:
            joined = [self.joined.get(a << 32 | b, 1 << 60) for a, b in zip(parts, parts[1:])]
            rank = min(joined)
            if rank == 1 << 60:
                last = token, token
                break
            at = joined.index(rank)
            last = parts[at], parts[at + 1]
            parts[at:at + 2] = [rank]
        self.halves[token] = last
        return last

    def _allowed(self, left: int | None, right: int) -> bool:
        """Whether merging by rank leaves ``right`` whole after ``left``.

        Merges are undone from the latest on. If the tokens that then meet could have been
        merged before the one just undone, that merge would have come first.
        """
        halves = self.halves
        merge = halves[right] if right in halves else self._last_merge(right)
        if merge == (right, right):
            return False
        undone = 1 << 60
        while left is not None:
            if self.joined.get(left << 32 | right, undone) < undone:
                return False
            latest = left if left > right else right
            merge = halves[latest] if latest in halves else self._last_merge(latest)
            if merge is None:
                return True
            if left > right:
                undone, left = left, merge[1]
            else:  # Of equal merges the first in the text comes first.
                undone, right = right + 1, merge[0]
        return True

    def _step(self, state: int, byte: int) -> tuple[int, int]:
        """Follow all open guesses over one byte; return the next state and the token that ends here."""
        children, neighbours, guesses, ended = self.children, self.neighbours, [], None
        for node, last in self.states[state]:
            node = children.get(node << 8 | byte)
            if node is None:
                continue
            if ended is None and (token := self.tokens[node]) is not None:
                pair = token if last is None else last + 1 << 32 | token
                allowed = neighbours.get(pair)
                if allowed is None:
                    allowed = neighbours[pair] = self._allowed(last, token)
                if allowed:
                    ended = token
            if node in self.inner:
                guesses.append((node, last))
        # Any beginning of a text has an encoding, so some token ends at every byte.
        guesses.append((0, ended))
        following = tuple(guesses)
        number = self.numbers.setdefault(following, len(self.states))
        if number == len(self.states):
            self.states.append(following)
        step = self.steps[state << 8 | byte] = number, ended
        return step

    def encode_piece(self, piece: str) -> bytes:
        """Token ids of one piece as little-endian unsigned 32-bit integers."""
        data = piece.encode("utf-8", "replace")
        whole = self.ranks.get(data)
        if whole is not None:
            return whole.to_bytes(4, "little")
        if len(self.steps) >= STEPS:
            self._forget()
        ends: list[int] = []
        state, steps = 0, self.steps
        for byte in data:
            state, token = steps.get(state << 8 | byte) or self._step(state, byte)
            ends.append(token)
        ids, at = [], len(data)
        while at:
            token = ends[at - 1]
            ids.append(token)
            at -= self.sizes[token]
        return array("I", ids[::-1]).tobytes()

    def decode(self, blocks: Iterable[bytes]) -> Iterator[str]:
        """Text of token ids, block by block; a character cut by a block's end comes with the next."""
        decoder = codecs.getincrementaldecoder("utf-8")("replace")
        for ids in blocks:
            yield decoder.decode(b"".join(map(self.bytes.__getitem__, np.frombuffer(ids, "<u4").tolist())))
        yield decoder.decode(b"", final=True)


def read_ranks(lines: Iterable[str]) -> dict[bytes, int]:
    """Ranks from lines of a base64 token and its rank."""
    return {base64.b64decode(token): int(rank) for token, rank in map(str.split, lines)}


@lru_cache(maxsize=1)
def _coder(held) -> tuple[PieceIds, Transducer]:
    transducer = Transducer(held.value)
    return PieceIds(transducer.encode_piece), transducer


def _shared_ranks(spark: SparkSession, path: str):
    """The rank file, read on the driver and sent to the tasks: a vocabulary has a fixed size."""
    with open(path, encoding="ascii") as lines:
        return spark.sparkContext.broadcast(read_ranks(lines))


def _encode(encoder: PieceIds, texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Token ids of all texts, one after the other, and the bytes where each text's ids start and the last ones end.

    Every distinct word is encoded once. Sorted, words with the same beginning take the same steps
    one after the other.
    """
    words = distinct_words(texts)
    order = pc.sort_indices(words.spaced).to_numpy()
    place = np.concatenate([np.argsort(order), np.arange(len(order), len(order) + len(words.first))])
    coded = [encoder[" " + word] for word in words.spaced.take(pa.array(order)).to_pylist()]
    coded += [b"".join(encoder.encode(text)) for text in words.first.to_pylist()]
    sizes = np.fromiter(map(len, coded), np.int64, len(coded)) // 4
    numbers = place[words.numbers]
    ends = np.concatenate([[0], np.cumsum(sizes[numbers])])
    return gathered(np.frombuffer(b"".join(coded), "<u4"), sizes, numbers).tobytes(), 4 * ends[words.starts]


def encode_and_decode(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Encode the texts of ``docs`` and decode the ids again.

    Returns every row and column of ``docs`` but its text, and, replacing any of these names:
    ids (binary: token ids as little-endian unsigned 32-bit integers) and decoded (string). A
    null or empty text gives no ids and an empty string. ``ranks_path`` is a tiktoken rank file.
    """
    held = _shared_ranks(docs.sparkSession, ranks_path)
    kept = [c for c in docs.columns if c not in ("text", "ids", "decoded")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, transducer = _coder(held)
        for batch in batches:
            for part in slices(batch):
                joined, starts = _encode(encoder, part["text"])
                ids = [joined[a:b] for a, b in zip(starts.tolist(), starts[1:].tolist())]
                decoded = ["".join(transducer.decode(text[at:at + BLOCK] for at in range(0, len(text), BLOCK))) for text in ids]
                yield with_columns(part, kept, {"ids": pa.array(ids, pa.binary()), "decoded": pa.array(decoded, pa.string())})

    return docs.select(*kept, "text").mapInArrow(run, schema_with(docs, kept, "ids binary, decoded string"))
