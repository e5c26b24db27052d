"""Byte-level BPE encoding and decoding from a rank file, in time linear in the text.

The vocabulary is an Aho-Corasick automaton over bytes written as Latin-1.  From each
place the longest token is tried first; a token may follow another only if merging the
two tokens' bytes gives just these two, which is remembered for each pair.  When no
token fits, the last one is replaced by its next shorter prefix.  The result is what
merging pair by pair in rank order gives.
"""

from __future__ import annotations

import base64
import functools
import hashlib
import os
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from relaylens.llm.tables import bounded_batches
from relaylens.llm.tokens import TextEncoder

#: How byte-level vocabularies split a text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Pairs of tokens whose fit a worker remembers at most, about 40 MB.
REMEMBERED_PAIRS = 1 << 18


class LinearBpe:
    """Encoder and decoder for ``ranks``: token bytes and their ranks, all single bytes among them."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self._split = regex.compile(pattern)
        self._automaton = ahocorasick.Automaton()
        for token, rank in ranks.items():
            self._automaton.add_word(token.decode("latin-1"), (len(token), rank))
        self._automaton.make_automaton()
        self._fits: dict[tuple[int, int], bool] = {}
        self._shorter: dict[int, int] = {}
        self.text_encoder = TextEncoder(self._encode_part)

    def merged(self, data: bytes) -> list[int]:
        """Merging neighbours in rank order: the definition, for short byte strings."""
        parts = [data[i : i + 1] for i in range(len(data))]
        while len(parts) > 1:
            rank, at = min((self.ranks.get(a + b, len(self.ranks) + 1), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank > len(self.ranks):
                break
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return [self.ranks[p] for p in parts]

    def _may_follow(self, before: int, token: int) -> bool:
        pair = (before, token)
        if pair not in self._fits:
            if len(self._fits) >= REMEMBERED_PAIRS:
                self._fits.clear()
            data = self.tokens.get(before, b"") + self.tokens[token]
            self._fits[pair] = self.merged(data) == [x for x in pair if x >= 0]
        return self._fits[pair]

    def _next_shorter(self, token: int) -> int:
        """The longest other token that this one begins with, or -1."""
        if token not in self._shorter:
            data = self.tokens[token]
            self._shorter[token] = next((self.ranks[data[:n]] for n in range(len(data) - 1, 0, -1) if data[:n] in self.ranks), -1)
        return self._shorter[token]

    def encode_match(self, data: bytes) -> list[int]:
        """Ids of one match of the split pattern."""
        whole = self.ranks.get(data)
        if whole is not None and self._may_follow(-1, whole):
            return [whole]
        longest = [-1] * len(data)
        for end, (length, rank) in self._automaton.iter(data.decode("latin-1")):
            longest[end - length + 1] = rank  # ends ascend, so the longest comes last
        ids: list[int] = []
        dead = bytearray(len(data) + 1)  # places from which no tokens lead to the end
        at, token = 0, longest[0]
        while at < len(data):
            while token >= 0 and (dead[at + len(self.tokens[token])] or not self._may_follow(ids[-1] if ids else -1, token)):
                token = self._next_shorter(token)
            if token >= 0:
                ids.append(token)
                at += len(self.tokens[token])
                token = longest[at] if at < len(data) else -1
            else:
                dead[at] = 1
                last = ids.pop()
                at -= len(self.tokens[last])
                token = self._next_shorter(last)
        return ids

    def _encode_part(self, part: str) -> bytes:
        return np.array([i for m in self._split.findall(part) for i in self.encode_match(m.encode())], "<u4").tobytes()

    def encode(self, text: str | None) -> np.ndarray:
        """Ids of a whole text; null and empty texts have none."""
        return np.frombuffer(self.text_encoder(text), "<u4")

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids.tolist()))


@functools.cache
def load_ranks(path: str) -> LinearBpe:
    """The encoder for a rank file: one base64 token and its rank per line."""
    with open(path, "rb") as lines:
        return LinearBpe({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)})


def round_trip(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Encodes and decodes each row's text of ``docs`` (``doc_id, text``), null counting as empty.

    Returns ``doc_id, n_tokens, ids_sha256`` (ids as little-endian 32-bit integers) and
    ``decoded_sha256``.  ``ranks_path`` must lie at the same place on every executor.
    """
    bounded_batches(docs.sparkSession)

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = load_ranks(ranks_path)
        for batch in batches:
            rows = []
            for text in batch["text"]:
                ids = bpe.encode(text.as_py())
                rows.append((len(ids), hashlib.sha256(ids).hexdigest(), hashlib.sha256(bpe.decode(ids)).hexdigest()))
            columns = list(zip(*rows, strict=True)) or [[], [], []]
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch["doc_id"], "n_tokens": pa.array(columns[0], pa.int64()),
                "ids_sha256": pa.array(columns[1], pa.string()), "decoded_sha256": pa.array(columns[2], pa.string())})

    return docs.selectExpr("cast(doc_id as bigint) doc_id", "text").mapInArrow(
        of, "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string")


def default_file(name: str) -> str:
    """A vocabulary file of the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
