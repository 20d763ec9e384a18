"""Words, shingles and stored intermediate results, shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fleetvitals.sources.tables import shared_dir

SHINGLE_WORDS = 5
#: Texts are hashed together up to this size, which bounds memory.
BLOCK_BYTES = 1_000_000

_STEP = np.uint64(0x9E3779B97F4A7C15)
_IS_SPACE = np.isin(np.arange(256), list(b" \t\n\r\v\f"))
_BYTE_VALUES = np.array([xxhash.xxh3_64_intdigest(bytes([byte])) for byte in range(256)], np.uint64)


def checkpointed(df: DataFrame) -> DataFrame:
    """``df``, computed once and kept in the cluster's shared checkpoint folder."""
    context = df.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(shared_dir(df.sparkSession))
    return df.checkpoint()


def sent_if_small(df: DataFrame, rows: int = 1_000_000) -> DataFrame:
    """``df``, marked to be broadcast in a join if a count shows that it has at most ``rows`` rows of
    a few dozen bytes. A larger one is shuffled."""
    return F.broadcast(df) if df.count() <= rows else df


def utf8(text: str | None) -> bytes:
    """The text's UTF-8 bytes; none for a missing text."""
    return (text or "").encode("utf-8", "replace")


def hashed_words(texts: Iterable[bytes]) -> Iterator[np.ndarray]:
    """The 64-bit hashes of each text's words, which stand between ASCII white space, in order."""
    block, size = [], 0
    for text in texts:
        block.append(text)
        size += len(text)
        if size >= BLOCK_BYTES:
            yield from _hashed_block(block)
            block, size = [], 0
    yield from _hashed_block(block)


def _hashed_block(texts: list[bytes]) -> list[np.ndarray]:
    """A word's hash is a polynomial in its bytes' values, for all words of the block at once."""
    data = np.frombuffer(b" " + b" ".join(texts) + b" ", np.uint8)
    inside = ~_IS_SPACE[data]
    edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    starts, lengths = edges[::2], edges[1::2] - edges[::2]
    if not len(starts):
        return [np.empty(0, np.uint64) for _ in texts]
    offsets = np.cumsum(lengths) - lengths
    place = np.arange(lengths.sum()) - np.repeat(offsets, lengths)
    powers = np.cumprod(np.full(lengths.max(), _STEP))
    hashes = np.add.reduceat(_BYTE_VALUES[data[inside]] * powers[place], offsets)
    hashes ^= hashes >> np.uint64(32)
    ends = np.searchsorted(starts, np.cumsum([len(text) + 1 for text in texts[:-1]]) + 1)
    return np.split(hashes * _STEP, ends)


def shingles(hashes: np.ndarray, size: int = SHINGLE_WORDS) -> np.ndarray:
    """One hash for each run of ``size`` words, in order; a shorter text is one run, an
    empty one has none."""
    size = min(size, len(hashes))
    if not size:
        return hashes
    count = len(hashes) - size + 1
    rolled = np.full(count, size, np.uint64)
    for start in range(size):
        rolled = (rolled ^ hashes[start : start + count]) * _STEP
        rolled ^= rolled >> np.uint64(29)
    return rolled


def distinct(values: np.ndarray) -> np.ndarray:
    """Sorted values, each once."""
    values = np.sort(values)
    return values[np.concatenate([[True], values[1:] != values[:-1]])] if len(values) else values


def shingle_sets(texts: Iterable[str | None]) -> Iterator[np.ndarray]:
    """Each text's sorted distinct shingles; A-Z counts as a-z."""
    return (distinct(shingles(words)) for words in hashed_words(utf8(text).lower() for text in texts))


def record_batch(schema: pa.Schema, columns: list) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(values, field.type) for values, field in zip(columns, schema, strict=True)], schema=schema
    )


Step = Callable[[Iterator[pa.RecordBatch], pa.Schema], Iterator[pa.RecordBatch]]


def map_texts(docs: DataFrame, step: Step, columns: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``step`` over Arrow batches of each document's id and text.

    ``columns`` declares what comes out; ``{id}`` in it stands for the type of the ids.
    """
    columns = columns.format(id=docs.schema[id_col].dataType.simpleString())
    schema = to_arrow_schema(StructType.fromDDL(columns))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return texts.mapInArrow(lambda batches: step(batches, schema), columns)
