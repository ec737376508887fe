"""Words of whole Arrow text columns as NumPy arrays, and small helpers for map tasks.

A text column arrives in a task as one byte buffer with offsets. Words are
found and hashed on that buffer at once, without a Python object per word.
Word hashes are 64 bits wide; operators that need certainty compare the bytes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from kontor.session import shared_work_dir

GROUP_BYTES = 1 << 20
_ODD = np.uint64(0x9E3779B97F4A7C15)
_BASE = np.uint64(0xD6E8FEB86659FD93)
_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64)
_BYTE_VALUES[0] = 0
_powers: dict[str, np.ndarray] = {}


def lowercase_table(separators: str) -> np.ndarray:
    """A byte table: A-Z become a-z, separator bytes become 0, others stay.

    Bytes from 0x80 on are parts of non-ASCII characters and always stay.
    """
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    table[[ord(c) for c in separators]] = 0
    return table


# Words of letters and digits; everything else in ASCII separates them.
ALPHANUMERIC = lowercase_table(
    "".join(chr(c) for c in range(128) if not chr(c).isalnum())
)
# Words between ASCII white space.
WHITESPACE = lowercase_table("\x00 \t\n\x0b\x0c\r")


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all bits (an invertible finalizer)."""
    values = (values ^ (values >> np.uint64(32))) * _ODD
    values = (values ^ (values >> np.uint64(29))) * _BASE
    return values ^ (values >> np.uint64(32))


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the offsets of its rows; null rows are empty."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    if not len(column):
        bounds = np.zeros(1, np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[bounds[0] : bounds[-1]], bounds - bounds[0]


def groups(offsets: np.ndarray, limit: int = GROUP_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges whose texts hold about ``limit`` bytes; a longer text is a range of its own."""
    first, rows = 0, len(offsets) - 1
    while first < rows:
        last = int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1
        last = min(max(last, first + 1), rows)
        yield first, last
        first = last


def _power_tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers.get("up", ())) < size:
        size = max(size, GROUP_BYTES * 2)
        inverse = np.uint64(pow(int(_BASE), -1, 2**64))
        for name, factor in (("up", _BASE), ("down", inverse)):
            steps = np.full(size, factor, np.uint64)
            steps[0] = 1
            _powers[name] = np.cumprod(steps)
    return _powers["up"], _powers["down"]


def words(
    data: np.ndarray, offsets: np.ndarray, table: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and hash of every word, and the first word index of every row (one more at the end).

    ``offsets`` are relative to ``data``. A word never crosses from one row into the next.
    """
    mapped = table[data]
    inside = mapped != 0
    row_start = np.zeros(len(data) + 1, bool)
    row_start[offsets] = True
    before = np.concatenate(([False], inside[:-1])) if len(data) else inside
    starts = np.flatnonzero(inside & (~before | row_start[:-1]))
    after = np.concatenate((inside[1:], [False])) if len(data) else inside
    ends = np.flatnonzero(inside & (~after | row_start[1:])) + 1
    up, down = _power_tables(len(data) + 1)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[mapped] * up[: len(data)], out=total[1:])
    hashes = mix((total[ends] - total[starts]) * down[starts])
    return starts, ends, hashes, np.searchsorted(starts, offsets)


def combine(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash of every run of ``width`` neighbouring words."""
    count = len(hashes) - width + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    out = hashes[:count].copy()
    for step in range(1, width):
        out = out * _ODD + hashes[step : step + count]
        out ^= out >> np.uint64(31)
    return mix(out)


def map_rows(
    documents: DataFrame,
    columns: list[str],
    function: Callable[[pa.RecordBatch], Iterator[pa.RecordBatch]],
    fields: list[T.StructField],
) -> DataFrame:
    """Apply ``function`` to Arrow batches of ``columns``; other columns of the input are not read."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from function(batch)

    return documents.select(*columns).mapInArrow(run, T.StructType(fields))


def field(name: str, kind: T.DataType | None = None) -> T.StructField:
    """A nullable output column, long unless said otherwise."""
    return T.StructField(name, kind or T.LongType(), True)


def cut_lineage(frame: DataFrame) -> DataFrame:
    """Write the frame to the shared checkpoint folder and continue from there.

    A lost executor then costs no recomputation of earlier stages.
    """
    shared_work_dir(frame.sparkSession)
    return frame.checkpoint()


def ship(spark: SparkSession, path: str):
    """The bytes of one tokenizer file, sent to the tasks; a vocabulary file has a few MB at most."""
    with open(path, "rb") as file:
        return spark.sparkContext.broadcast(file.read())
