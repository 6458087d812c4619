"""Token counts by byte-pair merging, without producing identifiers.

A piece of text starts as a linked list of byte symbols. All adjacent pairs that the vocabulary can merge wait in a
heap; the pair of lowest rank is merged first, which may put new pairs with its neighbours in the heap. Each merge
takes one symbol away, so the count is the number of initial symbols minus the merges.
"""

from __future__ import annotations

import heapq
import json
import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from tokenizers import Tokenizer

from clearance.llm.common import small_batches, texts_of
from clearance.llm.word_pieces import Memory, plain_pieces


def _byte_symbols() -> dict[int, str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(printable)]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}


class PairMerger:
    """Counts the tokens of text under a byte-level pair vocabulary with word ends (a ``tokenizers`` JSON file)."""

    def __init__(self, vocabulary: str):
        spec = json.loads(vocabulary)
        self.library = Tokenizer.from_str(vocabulary)
        self.rank = {tuple(pair): i for i, pair in enumerate(spec["model"]["merges"])}
        self.end = spec["model"]["end_of_word_suffix"] or ""
        self.symbols = _byte_symbols()
        special = [re.escape(t["content"]) for t in spec["added_tokens"]]
        self.special = re.compile("|".join(special) or r"(?!)")
        self.pieces = Memory(lambda pieces: map(self.merged, pieces))
        self.chunks = Memory(lambda chunks: map(self.chunk, chunks))

    def merged(self, piece: str) -> int:
        """Tokens of one piece, by merging pairs of lowest rank first."""
        return self.merge_symbols(piece if piece.isascii() else piece.encode().decode("latin-1").translate(self.symbols))

    def merge_symbols(self, symbols: str) -> int:
        text = list(symbols)
        text[-1] += self.end
        size = count = len(text)
        after, before = list(range(1, size + 1)), list(range(-1, size - 1))
        rank = self.rank.get
        waiting = []

        def offer(left: int, right: int) -> None:
            pair = text[left], text[right]
            order = rank(pair)
            if order is not None:
                heapq.heappush(waiting, (order, left, right, pair))

        for i in range(size - 1):
            offer(i, i + 1)
        while waiting:
            _, left, right, pair = heapq.heappop(waiting)
            if (text[left], text[right]) != pair or after[left] != right:
                continue  # one of the two was merged with another symbol meanwhile
            text[left], text[right] = pair[0] + pair[1], None
            count -= 1
            after[left] = following = after[right]
            if following < size:
                before[following] = left
                offer(left, following)
            if before[left] >= 0:
                offer(before[left], left)
        return count

    def chunk(self, chunk: bytes) -> int:
        """Tokens of a run of text without white space."""
        text = chunk.decode()
        pieces = plain_pieces(text)
        if pieces is not None:
            return sum(self.pieces.of(pieces))
        count = len(self.special.findall(text))
        for part in self.special.split(text):
            for symbols, _ in self.library.pre_tokenizer.pre_tokenize_str(self.library.normalizer.normalize_str(part)):
                count += self.merge_symbols(symbols)
        return count

    def count(self, text: bytes) -> int:
        """Tokens of a whole text in UTF-8."""
        return sum(self.chunks.of(text.split()))


@lru_cache(maxsize=2)
def _merger(vocabulary: str) -> PairMerger:
    return PairMerger(vocabulary)


def count_tokens(docs: DataFrame, vocabulary_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token count of every whole text: ``id, n_bytes, n_tokens``.

    ``vocabulary_path`` is a file on the driver; its content goes to the executors with the task. Null texts count as
    empty and have no tokens. Special token strings inside a text count as one token each. Other columns are ignored.
    """
    with open(vocabulary_path, encoding="utf-8") as file:
        vocabulary = docs.sparkSession.sparkContext.broadcast(file.read())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merger = _merger(vocabulary.value)
        for batch in small_batches(batches):
            texts = [x or b"" for x in batch.column("text").cast(pa.binary()).to_pylist()]
            sizes = pa.array(map(len, texts), pa.int64())
            tokens = pa.array(map(merger.count, texts), pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("id"), sizes, tokens], ["id", "n_bytes", "n_tokens"])

    schema = T.StructType(
        [
            T.StructField("id", docs.schema[id_col].dataType),
            T.StructField("n_bytes", T.LongType()),
            T.StructField("n_tokens", T.LongType()),
        ]
    )
    return texts_of(docs, id_col, text_col).mapInArrow(count, schema)
