"""Words of many texts at once, as Arrow and numpy arrays.

A word is a run of characters other than ASCII white space. All functions run
inside Spark tasks on one batch of rows at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text worked on at once; a longer text is worked on alone.
CHUNK = 1 << 20


def chunks(batches: Iterator[pa.RecordBatch], column: str | int = "text", limit: int = CHUNK) -> Iterator[pa.RecordBatch]:
    """The batches cut into pieces of at most ``limit`` bytes of ``column``, or one row."""
    for batch in batches:
        if not batch.num_rows:
            continue
        size = pc.fill_null(pc.binary_length(batch.column(column)), 0)
        ends = np.cumsum(np.asarray(size, dtype=np.int64))
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
            yield batch.slice(start, stop - start)
            start = stop
        # Arrow would keep what it has freed, and the worker take it along into later tasks.
        pa.default_memory_pool().release_unused()


def split(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Number of words of each text (null: none), and all words in order."""
    lists = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    values = lists.flatten()
    real = np.asarray(pc.binary_length(values)) > 0
    ends = np.concatenate([[0], np.cumsum(real)])
    places = np.asarray(lists.offsets, dtype=np.int64) - lists.offsets[0].as_py()
    counts = np.diff(ends[places])
    if not real.all():
        values = values.filter(pa.array(real))
    return counts, values


def as_bytes(values: pa.Array) -> list[bytes]:
    """The strings of an Arrow array without nulls as Python bytes."""
    if not len(values):
        return []
    _, offsets, data = values.buffers()
    kind = np.int64 if pa.types.is_large_string(values.type) or pa.types.is_large_binary(values.type) else np.int32
    ends = np.frombuffer(offsets, dtype=kind)[values.offset : values.offset + len(values) + 1]
    if data is None:
        return [b""] * len(values)
    raw = data.slice(int(ends[0]), int(ends[-1] - ends[0])).to_pybytes()
    places = (ends - ends[0]).tolist()
    return [raw[a:b] for a, b in zip(places, places[1:])]


def distinct(values: pa.Array) -> tuple[np.ndarray, list[bytes]]:
    """For each string the number of its distinct value, and those values."""
    coded = values.dictionary_encode()
    return np.asarray(coded.indices), as_bytes(coded.dictionary)


def starts(counts: np.ndarray) -> np.ndarray:
    """Where each text's items begin in the flat array, and its length at the end."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def spans(begin: np.ndarray, length: np.ndarray) -> np.ndarray:
    """All positions of the spans that start at ``begin``, one span after the other."""
    ends = np.cumsum(length, dtype=np.int64)
    total = int(ends[-1]) if len(ends) else 0
    return np.arange(total, dtype=np.int64) + np.repeat(begin - (ends - length), length)


#: What each byte becomes in plain words: A-Z in lower case, ASCII other than letters and digits a space.
PLAIN = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32 for b in range(256)
)


def plain(texts: pa.Array) -> pa.Array:
    """The texts (null: empty) with A-Z in lower case and a space for other ASCII than letters and digits."""
    texts = pc.fill_null(texts, "")
    if not len(texts):
        return texts.cast(pa.large_string())
    sizes = np.asarray(pc.binary_length(texts), dtype=np.int64)
    data = b"".join(as_bytes(texts)).translate(PLAIN)
    return pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(starts(sizes)), pa.py_buffer(data))
