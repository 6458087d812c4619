"""Packing by powers of two.

Each document is tokenized, ended by a separator token and cut into pieces whose lengths are powers of two: as many of
the longest length as fit, then the binary digits of the rest. Every piece is a sequence of its own. No sequence
crosses documents, none needs padding, and sequences of equal length share a bucket, so a batch is a plain rectangle.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from tokenizers import Tokenizer, normalizers, pre_tokenizers

from clearance.llm.common import small_batches, texts_of
from clearance.llm.word_pieces import Memory, is_plain, text_pieces

#: A sequence id holds, from its highest bits: the bucket, the partition and the position there.
PARTITION_BITS, POSITION_BITS = 24, 33
#: Texts are encoded together up to about this size.
BYTES_AT_ONCE = 4 << 20


class ChunkEncoder:
    """Token ids of texts under a word-level vocabulary, as little-endian unsigned 32-bit numbers.

    The tokenizer library encodes every distinct piece once; texts are put together from what is remembered. Only the
    distinct pieces of a batch become Python objects. ``chunks`` has those that the library has to take apart itself.
    """

    def __init__(self, vocabulary: str):
        self.library = Tokenizer.from_str(vocabulary)
        tokens = self.library.get_vocab(with_added_tokens=True)
        self.ends_word = np.zeros(max(tokens.values()) + 1, bool)
        self.ends_word[[i for token, i in tokens.items() if token.endswith("</w>")]] = True
        # pieces come lower-cased and apart, so that only the merging is left to do
        self.merger = Tokenizer.from_str(vocabulary)
        self.merger.normalizer = normalizers.Sequence([])
        split = [pre_tokenizers.CharDelimiterSplit(" "), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)]
        self.merger.pre_tokenizer = pre_tokenizers.Sequence(split)
        self.pieces = Memory(self._encode_pieces)
        self.chunks = Memory(lambda chunks: map(self._encode_whole, chunks))

    def _merge(self, pieces: list[str]) -> list[bytes]:
        ids = np.array(self.merger.encode_batch_fast([" ".join(pieces)], add_special_tokens=False)[0].ids, "<u4")
        ends = (np.flatnonzero(self.ends_word[ids]) + 1) * 4
        data, starts = ids.tobytes(), [0, *ends.tolist()]
        return [data[a:b] for a, b in zip(starts, starts[1:], strict=False)]

    def _encode_pieces(self, pieces: list[str]) -> list[bytes]:
        plain = [is_plain(piece) for piece in pieces]
        merged = iter(self._merge(list(compress(pieces, plain))))
        return [next(merged) if simple else self.chunks.of([piece])[0] for piece, simple in zip(pieces, plain, strict=True)]

    def _encode_whole(self, chunk: str) -> bytes:
        return np.array(self.library.encode(chunk, add_special_tokens=False).ids, "<u4").tobytes()

    def encode(self, texts: pa.Array) -> Iterator[bytes]:
        """Ids of several texts, whose new pieces are encoded together; a null text has none."""
        texts = pc.fill_null(texts.cast(pa.string()), "")
        sizes = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
        cuts = [0, *(np.flatnonzero(np.diff(sizes // BYTES_AT_ONCE)) + 1).tolist(), len(texts)]
        for start, end in zip(cuts, cuts[1:], strict=False):
            yield from self._encode_together(texts[start:end])

    def _encode_together(self, texts: pa.StringArray) -> Iterator[bytes]:
        pieces, ends = text_pieces(texts)
        numbered = pieces.dictionary_encode()
        # pieces hold no line breaks; one long string is turned into Python's faster than many short ones
        distinct = pc.binary_join(pa.ListArray.from_arrays([0, len(numbered.dictionary)], numbered.dictionary), "\n")[0].as_py().split("\n")
        ids = pa.array(self.pieces.of(distinct) if len(pieces) else [], pa.large_binary()).take(numbered.indices)
        places, data = np.frombuffer(ids.buffers()[1], np.int64), ids.buffers()[2]
        start = 0
        for end in places[ends].tolist():
            yield data[start:end].to_pybytes()
            start = end

    def forget(self) -> None:
        """Let go of all that is remembered, and of the memory that held the texts."""
        self.pieces.clear()
        self.chunks.clear()
        pa.default_memory_pool().release_unused()


@lru_cache(maxsize=2)
def _encoder(vocabulary: str) -> ChunkEncoder:
    return ChunkEncoder(vocabulary)


def binary_lengths(size: int, longest: int) -> list[int]:
    """Powers of two that add up to ``size``, none above ``longest``, from long to short."""
    whole, rest = divmod(size, longest)
    return [longest] * whole + [1 << b for b in reversed(range(longest.bit_length())) if rest >> b & 1]


def pack_by_powers(
    docs: DataFrame, vocabulary_path: str, longest: int = 2048, separator: int = 1,
    id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """Cut every document's tokens into sequences whose lengths are powers of two up to ``longest``.

    Returns one row per sequence: ``id, start, length, ids, doc_tokens, sequence_id``. ``ids`` holds little-endian
    unsigned 32-bit numbers, ``start`` counts the document's ids before them and ``doc_tokens`` all of its ids with
    the separator. Sequence ids are unique, ascend with the length and repeat when a task is recomputed. A null or
    empty text is one sequence of the separator alone. Repeated rows are packed each; other columns are ignored.
    """
    if longest < 1 or longest & (longest - 1):
        raise ValueError("longest must be a power of two")
    with open(vocabulary_path, encoding="utf-8") as file:
        vocabulary = docs.sparkSession.sparkContext.broadcast(file.read())
    end = np.array([separator], "<u4").tobytes()
    names = ["id", "start", "length", "ids", "doc_tokens", "sequence_id"]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(vocabulary.value)
        used: Counter[int] = Counter()
        partition = TaskContext.get().partitionId() << POSITION_BITS
        for batch in small_batches(batches, 512):
            row, start, length, ids, total, sequence = [], [], [], [], [], []
            for i, data in enumerate(encoder.encode(batch.column("text"))):
                data += end
                size, done = len(data) // 4, 0
                for n in binary_lengths(size, longest):
                    bucket = n.bit_length()
                    row.append(i)
                    start.append(done)
                    length.append(n)
                    ids.append(data[4 * done : 4 * (done + n)])
                    total.append(size)
                    sequence.append(bucket << PARTITION_BITS + POSITION_BITS | partition | used[bucket])
                    used[bucket] += 1
                    done += n
            columns = [batch.column("id").take(pa.array(row, pa.int64())), *(pa.array(x, pa.int64()) for x in (start, length))]
            columns += [pa.array(ids, pa.binary()), *(pa.array(x, pa.int64()) for x in (total, sequence))]
            yield pa.RecordBatch.from_arrays(columns, names)
        encoder.forget()  # the process lives on and has other work to do

    kinds = [docs.schema[id_col].dataType, T.LongType(), T.LongType(), T.BinaryType(), T.LongType(), T.LongType()]
    schema = T.StructType([T.StructField(n, k) for n, k in zip(names, kinds, strict=True)])
    return texts_of(docs, id_col, text_col).mapInArrow(pack, schema)
