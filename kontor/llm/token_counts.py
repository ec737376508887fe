"""Count the tokens of whole texts, huge ones included.

A huge text is encoded in overlapping chunks, which are spliced where both have
the same token. That is safe for byte-pair encodings: tokens are the encoding of
their text if every two neighbours are the encoding of theirs. Up to the shared
token all neighbours come from the one chunk and from there on from the other.
If an overlap holds no shared token, it is widened until it does.

Short texts are taken apart at spaces, where a byte-level pre-tokenizer starts a
new unit whatever stands before, and every distinct unit is encoded once.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer
from tokenizers.processors import ByteLevel

from kontor.llm.texts import field, groups, map_rows, ship, text_buffer

# A boundary that stays whatever surrounds it; the space belongs to what follows.
_STABLE = re.compile(r" (?=\S)")
# Bytes that a task's tables of units may take before they start anew; the counts don't depend on it.
TABLE_BYTES = 64 << 20
# What an entry takes besides its characters.
ENTRY_BYTES = 170


def stable_at_spaces(definition: bytes) -> bool:
    """Whether texts may be cut before a space: a plain byte-level pre-tokenizer, no token across one."""
    rules = json.loads(definition)
    units = rules.get("pre_tokenizer") or {}
    return (
        units.get("type") == "ByteLevel"
        and units.get("use_regex", True)
        and not units.get("add_prefix_space")
        and not rules.get("normalizer")
        and not any(
            " " in token["content"] or token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in rules.get("added_tokens", [])
        )
    )


class TokenCounter:
    """Token counts of texts; the library encodes every distinct unit between stable boundaries once."""

    def __init__(self, definition: bytes, chunk: int, overlap: int) -> None:
        self.tokenizer = Tokenizer.from_str(definition.decode())
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.cuts = stable_at_spaces(definition)
        self.chunk = chunk
        # A special string is one token, so an overlap must hold it whole.
        special = [len(token.content) for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.overlap = max(overlap, *[size + 1 for size in special])
        if self.cuts:
            # Offsets then cover the spaces as well.
            self.tokenizer.post_processor = ByteLevel(trim_offsets=False)
        self.sizes: dict[str, int] = {}
        self.first_sizes: dict[str, int] = {}
        self.held = 0

    def learn(self, texts: list[list[str]]) -> None:
        """Encode the units that are not in the tables yet."""
        if self.held > TABLE_BYTES:
            self.sizes.clear()
            self.first_sizes.clear()
            self.held = 0
        first = {units[0] for units in texts}.difference(self.first_sizes)
        rest = set().union(*(units[1:] for units in texts)).difference(self.sizes)
        for table, new, lead in ((self.first_sizes, list(first), ""), (self.sizes, list(rest), " ")):
            coded = self.tokenizer.encode_batch_fast(
                [lead + unit for unit in new], add_special_tokens=False
            )
            table.update(zip(new, map(len, coded), strict=True))
            self.held += sum(ENTRY_BYTES + len(unit) for unit in new)

    def total(self, units: list[str]) -> int:
        return self.first_sizes[units[0]] + sum(map(self.sizes.__getitem__, units[1:]))

    def encode(self, text: str, start: int, end: int) -> tuple[np.ndarray, np.ndarray]:
        """Where each token of one chunk ends in the text, and its id; -1 if it ends within a character."""
        coded = self.tokenizer.encode(text[start:end], add_special_tokens=False)
        offsets = np.array(coded.offsets, np.int64).reshape(-1, 2) + start
        ids = np.array(coded.ids, np.int64)
        ids[:-1][offsets[:-1, 1] > offsets[1:, 0]] = -1
        return offsets[:, 1], ids

    def count_long(self, text: str) -> int:
        """Tokens of a text that is encoded in overlapping chunks."""
        total, end = 0, min(self.chunk, len(text))
        ends, ids = self.encode(text, 0, end)
        while end < len(text):
            overlap, right_end = self.overlap, min(len(text), end + self.chunk)
            while True:
                # The next chunk starts where a token does, so that even a monotonous text meets soon.
                before = np.flatnonzero((ends <= end - overlap) & (ids >= 0))
                if not len(before):
                    # Not even the whole chunk will do.
                    return len(self.tokenizer.encode(text, add_special_tokens=False).ids)
                next_ends, next_ids = self.encode(text, int(ends[before[-1]]), right_end)
                # Tokens with equal ids and ends are as long as each other.
                own, other = (e[i >= 0] << 32 | i[i >= 0] for e, i in ((ends, ids), (next_ends, next_ids)))
                shared = np.intersect1d(own, other)
                if len(shared):
                    break
                overlap *= 2
            splice = shared[0] >> 32
            # The last token that ends here is the shared one.
            total += int(np.searchsorted(ends, splice, "right"))
            rest = int(np.searchsorted(next_ends, splice, "right"))
            ends, ids, end = next_ends[rest:], next_ids[rest:], right_end
        return total + len(ids)

    def count(self, texts: list[str]) -> list[int]:
        if not self.cuts:
            return [len(x) for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        short = [_STABLE.split(text) for text in texts if len(text) <= self.chunk]
        if short:
            self.learn(short)
        sizes = iter([self.total(units) for units in short])
        return [next(sizes) if len(text) <= self.chunk else self.count_long(text) for text in texts]


_counters: dict[tuple[str, int, int], TokenCounter] = {}


def shared_counter(definition: bytes, chunk: int, overlap: int) -> TokenCounter:
    """The counter of this worker process, which its tasks share; it holds one tokenizer at a time."""
    key = (sha256(definition).hexdigest(), chunk, overlap)
    if key not in _counters:
        _counters.clear()
        _counters[key] = TokenCounter(definition, chunk, overlap)
    return _counters[key]


def count_tokens(
    documents: DataFrame,
    tokenizer_path: str,
    id_column: str = "doc_id",
    text_column: str = "text",
    chunk: int = 1 << 15,
    overlap: int = 1 << 9,
) -> DataFrame:
    """Tokens of every whole text under a byte-level tokenizer definition (JSON).

    Returns one row per input row: the id column as it is, ``n_bytes`` (UTF-8)
    and ``n_tokens``, without begin, end or other added tokens. Strings of
    special tokens inside a text count as the tokenizer counts them. A null
    text has 0 bytes and 0 tokens. Repeated rows and null ids stay. Texts over
    ``chunk`` characters are encoded in chunks that overlap by ``overlap``
    characters or more. Other input columns are not read.
    """
    definition = ship(documents.sparkSession, tokenizer_path)

    def count(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        counter = shared_counter(definition.value, chunk, overlap)
        _, offsets = text_buffer(batch.column(1))
        for first, last in groups(offsets, 1 << 20):
            part = batch.slice(first, last - first)
            texts = [text or "" for text in part.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [
                    part.column(0),
                    pa.array(np.diff(offsets[first : last + 1]), pa.int64()),
                    pa.array(counter.count(texts), pa.int64()),
                ],
                names=[id_column, "n_bytes", "n_tokens"],
            )

    kind = documents.schema[id_column].dataType
    return map_rows(
        documents, [id_column, text_column], count,
        [field(id_column, kind), field("n_bytes"), field("n_tokens")],
    )
