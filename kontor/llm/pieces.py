"""Encode texts with a SentencePiece model and decode the ids again.

If no piece of the vocabulary continues past a whitespace marker, a text can be
cut before every run of markers and each cut-out word gets the same ids
wherever it stands. Every task keeps a table of the distinct marked words it has
met; the model segments each of them once and a text's ids are looked up and
joined by position.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from sentencepiece import sentencepiece_model_pb2

from kontor.llm.texts import field, groups, map_rows, ship, text_buffer

MARK = "▁"
_MARKED_WORD = re.compile(f"[ {MARK}]+[^ {MARK}]*")
# Entries a task keeps before it starts its table anew; the ids don't depend on it.
TABLE_WORDS = 500_000


def cuts_at_markers(model: bytes) -> bool:
    """Whether words can be encoded one by one: no piece and no text rule reaches across a marker."""
    spec = sentencepiece_model_pb2.ModelProto()
    spec.ParseFromString(model)
    rules = spec.normalizer_spec
    plain = (
        not rules.precompiled_charsmap
        and rules.add_dummy_prefix
        and rules.escape_whitespaces
        and not rules.remove_extra_whitespaces
        and not spec.trainer_spec.treat_whitespace_as_suffix
    )
    return plain and not any(
        MARK in piece.piece.lstrip(MARK) or piece.type == piece.USER_DEFINED
        for piece in spec.pieces
    )


class PieceTable:
    """Ids of whole texts from a table of distinct marked words."""

    def __init__(self, model: bytes) -> None:
        self.processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.by_word = cuts_at_markers(model)
        self.ids: dict[str, bytes] = {}
        self.begin = array("I", [self.processor.bos_id()]).tobytes()
        self.end = array("I", [self.processor.eos_id()]).tobytes()

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of every text with begin and end ids, each as a little-endian unsigned 32-bit integer."""
        if not self.by_word:
            coded = self.processor.encode(texts, num_threads=1)
            return [self.begin + array("I", ids).tobytes() + self.end for ids in coded]
        # The model puts one marker before a text, so every word starts with a marker.
        split = [_MARKED_WORD.findall(f" {text}") if text else [] for text in texts]
        if len(self.ids) > TABLE_WORDS:
            self.ids.clear()
        new = list(set().union(*split).difference(self.ids))
        # The marker that the model adds by itself stands for the word's first one.
        coded = self.processor.encode([word[1:] for word in new], num_threads=1)
        for word, ids in zip(new, coded, strict=True):
            self.ids[word] = array("I", ids).tobytes()
        for word in (" ", MARK):
            self.ids[word] = array("I", [self.processor.piece_to_id(MARK)]).tobytes()
        find = self.ids.__getitem__
        return [self.begin + b"".join(map(find, parts)) + self.end for parts in split]

    def decode(self, ids: bytes) -> str:
        return self.processor.decode(array("I", ids).tolist())


def encode_and_decode(
    documents: DataFrame, model_path: str, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Encode every text and decode its ids.

    Returns one row per input row: the id column as it is, ``n_tokens`` (begin
    and end ids included), ``ids`` (binary, each id as a little-endian unsigned
    32-bit integer) and ``decoded`` (the text that the ids stand for). A null
    text counts as empty and has only the begin and end ids. Repeated rows and
    null ids stay. Other input columns are not read.
    """
    model = ship(documents.sparkSession, model_path)
    tables: list[PieceTable] = []

    def code(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        if not tables:
            tables.append(PieceTable(model.value))
        _, offsets = text_buffer(batch.column(1))
        for first, last in groups(offsets, 4 << 20):
            part = batch.slice(first, last - first)
            ids = tables[0].encode([text or "" for text in part.column(1).to_pylist()])
            yield pa.RecordBatch.from_arrays(
                [
                    part.column(0),
                    pa.array([len(x) // 4 for x in ids], pa.int64()),
                    pa.array(ids, pa.binary()),
                    pa.array([tables[0].decode(x) for x in ids], pa.string()),
                ],
                names=[id_column, "n_tokens", "ids", "decoded"],
            )

    kind = documents.schema[id_column].dataType
    return map_rows(
        documents,
        [id_column, text_column],
        code,
        [field(id_column, kind), field("n_tokens"), field("ids", T.BinaryType()),
         field("decoded", T.StringType())],
    )
