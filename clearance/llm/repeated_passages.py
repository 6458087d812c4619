"""Repeated passages: bytes of a text that lie in a string of 50 bytes which an earlier document holds as well.

Strings are found by suffix sorting, with the sort dealt to many tasks:

* *Candidates.* Each 50-byte string is represented by the smallest hash among the 24-byte grams in it. Equal strings have
  equal representatives, so only stretches whose representative occurs in several documents can repeat. All occurrences
  of a representative meet in one task, which gets one entry per batch of documents however frequent it is.
* *Passages.* The stretches of equal representative, at most 76 bytes long, go to the task of their representative.
* *Construction.* There the suffixes of all passages are sorted column by column: each round adds one more symbol of every
  passage and inserts it into the Burrows-Wheeler transform of the collection, together with the lengths of the prefixes
  that neighbours share. Both lie in files that a round reads in order and writes anew. Neighbours that share 50 bytes are
  occurrences of one string, and the smallest id among them keeps it.
"""

from __future__ import annotations

import os
import tempfile
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clearance.llm.common import small_batches, small_transfers, stored

WINDOW, GRAM = 50, 24
GRAMS = WINDOW - GRAM + 1
CODE_BITS = 48
#: Bytes hashed at a time, so that the numbers for them stay in the processor's cache.
SLICE = 1 << 16
#: Entries, passages and bytes of passages that a task gathers before it works on them.
ENTRIES, PASSAGES, PASSAGE_BYTES = 2_000_000, 400_000, 2_000_000
#: Bytes of text whose entries meet in one task, and the rows handed to Spark at once.
PART_BYTES, ROWS_AT_ONCE = 10_000_000, 50_000
#: With more different passages under one representative, their strings are compared one by one by a join.
CROWDED = 200_000
#: Tables of more bytes are not broadcast.
BROADCAST_BYTES = 64_000_000
NO_ID = np.iinfo(np.int64).max
NOTHING_BEFORE = 255  # no byte of UTF-8 text
PASSAGE = "code long, passage binary, id long, key long, start int, stop int"
SPAN = "id long, key long, start int, stop int"
REMAINDER = "id long, n_bytes long, n_removed long, n_spans long, kept binary"
_FACTOR, _MIX = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)


def _names(columns: str) -> list[str]:
    return [column.split()[0] for column in columns.split(",")]


def _representatives(text: np.ndarray) -> np.ndarray:
    """For every 50-byte string in ``text``, the smallest 48-bit hash of a gram in it."""
    hashes, length = text.astype(np.uint64) + np.uint64(1), 1
    eight = None
    while length < 16:
        hashes = hashes[:-length] * _power(length) + hashes[length:]
        length *= 2
        eight = hashes if length == 8 else eight
    hashes = hashes[: len(text) - GRAM + 1] * _power(8) + eight[16:]
    hashes = (hashes ^ hashes >> np.uint64(29)) * _MIX >> np.uint64(16)
    width = 1
    while width * 2 <= GRAMS:
        hashes = np.minimum(hashes[:-width], hashes[width:])
        width *= 2
    rest = GRAMS - width
    return np.minimum(hashes[: len(hashes) - rest], hashes[rest:])


def _power(exponent: int) -> np.uint64:
    return np.uint64(pow(int(_FACTOR), exponent, 1 << 64))


def _slices(texts: list[bytes]) -> Iterator[tuple[int, int, bytes]]:
    for doc, text in enumerate(texts):
        for start in range(0, len(text) - WINDOW + 1, SLICE):
            yield doc, start, text[start : start + SLICE + WINDOW - 1]


def stretches(texts: list[bytes]) -> Iterator[tuple[np.ndarray, ...]]:
    """Runs of 50-byte strings with one representative: document, first string, end of the run, representative."""
    group, size = [], 0

    def runs() -> tuple[np.ndarray, ...]:
        docs, offsets, parts = zip(*group)
        found = _representatives(np.frombuffer(b"".join(parts), np.uint8))
        ends = np.cumsum([len(p) for p in parts])
        starts = ends - [len(p) for p in parts]
        # a run also ends where its text ends, and after as many strings as a gram can represent
        first = np.union1d(np.flatnonzero(found[1:] != found[:-1]) + 1, starts)
        part = np.searchsorted(starts, first, "right") - 1
        stop = np.minimum(np.append(first[1:], len(found)), ends[part] - WINDOW + 1)
        pieces = np.maximum(-(-(stop - first) // GRAMS), 0)
        within = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        first, stop, part = (np.repeat(x, pieces) for x in (first, stop, part))
        first = first + within * GRAMS
        stop = np.minimum(stop, first + GRAMS)
        shift = np.array(offsets)[part] - starts[part]
        return np.array(docs)[part], first + shift, stop + shift, found[first]

    for doc, start, part in _slices(texts):
        group.append((doc, start, part))
        size += len(part)
        if size >= SLICE:
            yield runs()
            group, size = [], 0
    if group:
        yield runs()


def _texts(batch: pa.RecordBatch) -> list[bytes]:
    return batch.column("text").cast(pa.binary()).to_pylist()


def _planes(numbers: np.ndarray, width: int) -> bytes:
    """The low ``width`` bytes of each number, all first bytes first: those that hardly vary then compress well."""
    return np.ascontiguousarray(numbers.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].T).tobytes()


def _from_planes(held: bytes, width: int) -> np.ndarray:
    numbers = np.zeros((len(held) // width, 8), np.uint8)
    numbers[:, :width] = np.frombuffer(held, np.uint8).reshape(width, -1).T
    return numbers.ravel().view("<u8")


def _meetings(texts: DataFrame) -> int:
    """How many tasks the entries are dealt to: their number grows with the texts, so what one of them holds does not."""
    n_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return max(int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-n_bytes // PART_BYTES))


def _shared_stretches(texts: DataFrame) -> DataFrame:
    """``key, place``: where stretches begin whose representative another document has as well, in units of 8 bytes."""
    n_parts = _meetings(texts)

    def entries(part: int, known: bool, key: np.ndarray, place: np.ndarray, code: np.ndarray) -> pa.RecordBatch:
        # codes of one part share their highest bits
        held = {"keys": key.tobytes(), "places": _planes(place, 4), "codes": b"" if known else _planes(code, 5)}
        return pa.RecordBatch.from_pylist([{"part": part, "known": known} | held])

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, size, turn = [], 0, TaskContext.get().partitionId()

        def dealt() -> Iterator[pa.RecordBatch]:
            key, place, code = (np.concatenate(x) for x in zip(*found))
            found.clear()
            order = np.argsort(code, kind="stable")
            ordered, owners = code[order], key[order]
            new = np.append(True, ordered[1:] != ordered[:-1])
            # what several documents of the batch share is settled; one of them stands for all in the meeting
            group = np.cumsum(new) - 1
            several = np.bincount(group, np.append(False, (owners[1:] != owners[:-1]) & ~new[1:])) > 0
            shared = several[group]
            del ordered, owners, group
            # settled places go in the order of their documents, which compresses well, and to many tasks
            settled = np.sort(order[shared])
            for n, start in enumerate(range(0, len(settled), ROWS_AT_ONCE)):
                chosen = settled[start : start + ROWS_AT_ONCE]
                yield entries((turn * (ENTRIES // ROWS_AT_ONCE) + n) % n_parts, True, key[chosen], place[chosen], code)
            # a document that has it alone is asked for all its places
            sent = order[new | ~shared]
            key, place, code = key[sent], place[sent], code[sent]
            part = ((code >> np.uint64(CODE_BITS - 32)) * np.uint64(n_parts) >> np.uint64(32)).astype(np.int64)
            order = np.lexsort((place, key, part))
            bounds = np.searchsorted(part[order], np.arange(n_parts + 1))
            for p in np.flatnonzero(np.diff(bounds)):
                chosen = order[bounds[p] : bounds[p + 1]]
                yield entries(int(p), False, key[chosen], place[chosen], code[chosen])

        for batch in small_batches(batches):
            keys = batch.column("key").to_numpy()
            for doc, start, _, code in stretches(_texts(batch)):
                found.append((keys[doc], (start >> 3).astype(np.int32), code))
                size += len(code)
            if size >= ENTRIES:
                yield from dealt()
                found, size, turn = [], 0, turn + 1
        if size:
            yield from dealt()

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [(np.empty(0, np.int64), np.empty(0, np.int32), np.empty(0, np.uint64))]
        for batch in small_batches(batches, 1):
            row = batch.to_pylist()[0]
            key, place = np.frombuffer(row["keys"], np.int64), _from_planes(row["places"], 4).astype(np.int32)
            if row["known"]:
                yield pa.RecordBatch.from_pydict({"key": key, "place": place})
            else:
                found.append((key, place, _from_planes(row["codes"], 5)))
        key, place, code = (np.concatenate(x) for x in zip(*found))
        found.clear()
        order = np.lexsort((key, code))
        key, place, code = key[order], place[order], code[order]
        if len(code):
            group = np.cumsum(np.append(True, code[1:] != code[:-1])) - 1
            several = np.bincount(group, np.append(False, (key[1:] != key[:-1]) & (code[1:] == code[:-1]))) > 0
            shared = several[group]
            yield from small_batches([pa.RecordBatch.from_pydict({"key": key[shared], "place": place[shared]})], ROWS_AT_ONCE)

    dealt = texts.select("key", "text").mapInArrow(collect, "part long, known boolean, keys binary, places binary, codes binary")
    return dealt.repartitionById(n_parts, F.col("part").cast("int")).mapInArrow(meet, "key long, place int")


def _marked(places: DataFrame) -> DataFrame:
    """``key, packed``: per document, one bit for each place."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = []
            for places in batch.column("places"):
                places = places.values.to_numpy()
                bits = np.zeros(places.max() + 1, bool)
                bits[places] = True
                packed.append(np.packbits(bits).tobytes())
            yield pa.RecordBatch.from_arrays([batch.column("key"), pa.array(packed, pa.binary())], ["key", "packed"])

    return places.groupBy("key").agg(F.collect_list("place").alias("places")).mapInArrow(pack, "key long, packed binary")


def _passages(texts: DataFrame) -> DataFrame:
    """Stretches with a shared representative.

    Where a document of smaller id in the same batch has the same passage, it is settled: such stretches are put together
    and have no ``passage``.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        passages, columns = [], []

        def settled() -> pa.RecordBatch:
            code, ids, keys, start, stop = (np.concatenate(x) for x in zip(*columns))
            least: dict[bytes, int] = {}
            for passage, owner in zip(passages, ids.tolist()):
                if owner <= least.get(passage, NO_ID):
                    least[passage] = owner
            repeated = ids > np.fromiter(map(least.__getitem__, passages), np.int64, len(passages))
            # a repeated row has the key of its copy, and starts again
            apart = (keys[1:] != keys[:-1]) | (start[1:] <= start[:-1]) | (start[1:] > stop[:-1]) | ~repeated[:-1]
            apart = np.append(True, apart) | ~repeated
            first = np.flatnonzero(apart)
            stop = stop[np.append(first[1:], len(apart)) - 1]
            repeated, ids, keys, start = (x[first] for x in (repeated, ids, keys, start))
            held = pa.array([None if gone else passages[i] for i, gone in zip(first.tolist(), repeated.tolist())], pa.binary())
            code = np.where(repeated, keys, code[first].astype(np.int64))
            numbers = (pa.array(x.astype(t)) for x, t in ((ids, np.int64), (keys, np.int64), (start, np.int32), (stop, np.int32)))
            return pa.RecordBatch.from_arrays([pa.array(code), held, *numbers], _names(PASSAGE))

        for batch in small_batches(batches):
            found = _texts(batch)
            marks = batch.column("packed").to_pylist()
            bits = np.unpackbits(np.frombuffer(b"".join(marks), np.uint8)).astype(bool)
            length = np.array([8 * len(m) for m in marks])
            first = np.cumsum(length) - length
            ids, keys = batch.column("id").to_numpy(), batch.column("key").to_numpy()
            for doc, start, stop, code in stretches(found):
                place = start >> 3
                kept = bits[first[doc] + np.minimum(place, length[doc] - 1)] & (place < length[doc])
                doc, start, stop, code = doc[kept], start[kept], stop[kept], code[kept]
                stop = stop + WINDOW - 1
                passages += [found[d][a:b] for d, a, b in zip(doc.tolist(), start.tolist(), stop.tolist())]
                columns.append((code, ids[doc], keys[doc], start, stop))
            if len(passages) >= PASSAGES:
                yield from small_batches([settled()], ROWS_AT_ONCE)
                passages, columns = [], []
        if passages:
            yield from small_batches([settled()], ROWS_AT_ONCE)

    return texts.mapInArrow(cut, PASSAGE)


def _shortest(lengths: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Smallest of ``lengths`` between each ``first`` and ``last``, both included; ``lengths`` ends with a spare entry."""
    bounds = np.append(np.stack([first, last + 1], 1).ravel(), len(lengths) - 1)
    return np.minimum.reduceat(lengths, bounds)[:-1:2].astype(np.int64)


def sorted_suffixes(passages: list[bytes], folder: str) -> tuple[np.ndarray, np.ndarray]:
    """Burrows-Wheeler transform of a collection and the prefix lengths that neighbouring suffixes share.

    Round by round the suffixes grow by one symbol: the symbol before a suffix leads the next one, whose place follows from
    counting that symbol up to here. Rounds read both arrays from files in ``folder`` and write them to new ones.
    """
    lengths = np.fromiter(map(len, passages), np.int64, len(passages))
    longest, count = int(lengths.max()), len(passages)
    columns = np.full((longest + 1, count), NOTHING_BEFORE, np.uint8)
    every = np.frombuffer(b"".join(passages), np.uint8)
    owner = np.repeat(np.arange(count), lengths)
    columns[np.repeat(np.cumsum(lengths), lengths) - 1 - np.arange(len(every)), owner] = every

    def file(name: str, turn: int, size: int) -> np.ndarray:
        return np.asarray(np.memmap(os.path.join(folder, f"{name}-{turn % 2}"), np.uint8, "w+", shape=(size,)))

    symbols, shared = file("symbols", 0, count), file("shared", 0, count + 1)
    symbols[:], shared[:] = columns[0], 0
    place = np.arange(count)
    active = place[symbols != NOTHING_BEFORE]
    for turn in range(1, longest + 1):
        active = active[np.argsort(place[active])]
        own = place[active]
        order = np.argsort(symbols, kind="stable")
        rank = np.empty(len(symbols), np.int32)
        rank[order] = np.arange(len(symbols), dtype=np.int32)
        at = rank[own].astype(np.int64)
        # the prefix shared with a neighbour of the same first symbol is one longer than what follows it shares
        before, after = np.zeros(len(own), np.int64), np.zeros(len(own), np.int64)
        previous, following = order[np.maximum(at - 1, 0)], order[np.minimum(at + 1, len(order) - 1)]
        inner = (at > 0) & (symbols[previous] == symbols[own])
        before[inner] = 1 + _shortest(shared, previous[inner] + 1, own[inner])
        inner = (at < len(order) - 1) & (symbols[following] == symbols[own])
        after[inner] = 1 + _shortest(shared, own[inner] + 1, following[inner])
        new = at + count  # the empty suffixes come first
        size = len(symbols) + len(active)
        old = np.ones(size, bool)
        old[new] = False
        grown, grown_shared = file("symbols", turn, size), file("shared", turn, size + 1)
        grown[old], grown[new] = symbols, columns[turn, active]
        grown_shared[:-1][old] = shared[:-1]
        grown_shared[new + 1] = after
        grown_shared[new] = before
        grown_shared[-1] = 0
        symbols, shared = grown, grown_shared
        place[active] = new
        active = active[columns[turn, active] != NOTHING_BEFORE]
    return symbols, shared[:-1]


def earliest_holders(passages: list[bytes], ids: np.ndarray) -> np.ndarray:
    """For every 50-byte string of every passage, the smallest id of a passage with that string; a line per passage."""
    longest = max(map(len, passages))
    with tempfile.TemporaryDirectory() as folder:
        symbols, shared = sorted_suffixes(passages, folder)
        strings = np.cumsum(shared < WINDOW)
        following = np.empty(len(symbols), np.int64)
        following[np.argsort(symbols, kind="stable")] = np.arange(len(symbols)) + len(passages)
        ended = symbols == NOTHING_BEFORE
    place, active = np.arange(len(passages)), np.arange(len(passages))
    owners, offsets, found = [], [], []
    lengths = np.fromiter(map(len, passages), np.int64, len(passages))
    for length in range(1, longest + 1):
        active = active[~ended[place[active]]]
        place[active] = following[place[active]]
        if length >= WINDOW:
            owners.append(active)
            offsets.append(lengths[active] - length)
            found.append(strings[place[active]])
    owners, offsets, found = map(np.concatenate, (owners, offsets, found))
    least = np.full(strings[-1] + 1, NO_ID)
    np.minimum.at(least, found, ids[owners])
    holders = np.full((len(passages), longest - WINDOW + 1), NO_ID)
    holders[owners, offsets] = least[found]
    return holders


def _repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Spans of passages that lie in strings with a smaller holder; rows come sorted by representative."""

    def spans(ids: np.ndarray, keys: np.ndarray, start: np.ndarray, stop: np.ndarray) -> pa.RecordBatch:
        numbers = zip((ids, keys, start, stop), (np.int64, np.int64, np.int32, np.int32))
        return pa.RecordBatch.from_arrays([pa.array(x.astype(t)) for x, t in numbers], _names(SPAN))

    def judged(rows: pa.Table) -> pa.RecordBatch:
        held = rows.column("passage").combine_chunks().dictionary_encode()
        which = held.indices.to_numpy()
        ids, keys, start = (rows.column(c).to_numpy() for c in ("id", "key", "start"))
        least, codes = np.full(len(held.dictionary), NO_ID), np.empty(len(held.dictionary), np.int64)
        np.minimum.at(least, which, ids)
        codes[which] = rows.column("code").to_numpy()
        # a passage that is alone under its representative shares strings with its own copies only
        _, group, members = np.unique(codes, return_inverse=True, return_counts=True)
        mixed = members[group] > 1
        strings = pc.binary_length(held.dictionary).to_numpy() - WINDOW + 1
        holders = np.where(np.arange(strings.max()) < strings[:, None], least[:, None], NO_ID)
        if mixed.any():
            found = earliest_holders(held.dictionary.filter(pa.array(mixed)).to_pylist(), least[mixed])
            holders[mixed, : found.shape[1]] = found
        repeated = holders[which] < ids[:, None]
        edge = np.zeros((len(ids), 1), bool)
        changed = np.diff(np.hstack([edge, repeated, edge]).astype(np.int8), axis=1)
        row, first = np.nonzero(changed == 1)
        _, last = np.nonzero(changed == -1)
        return spans(ids[row], keys[row], start[row] + first, start[row] + last + WINDOW - 1)

    gathered, size = [], 0
    for batch in batches:
        alone = batch.filter(batch.column("passage").is_null())
        if alone.num_rows:
            yield spans(*(alone.column(c).to_numpy() for c in ("id", "key", "start", "stop")))
        batch = batch.filter(batch.column("passage").is_valid())
        if not batch.num_rows:
            continue
        if size >= PASSAGE_BYTES:
            code = batch.column("code").to_numpy()
            same = int(np.searchsorted(code, gathered[-1].column("code")[-1].as_py(), "right"))
            gathered.append(batch.slice(0, same))
            if same < batch.num_rows:
                yield judged(pa.Table.from_batches(gathered))
                gathered, size = [], 0
                batch = batch.slice(same)
            else:
                continue
        gathered.append(batch)
        size += batch.column("passage").nbytes
    if gathered:
        yield judged(pa.Table.from_batches(gathered))


def _repeats_one_by_one(passages: DataFrame) -> DataFrame:
    """The same for passages of crowded representatives, whose strings are grouped each by itself."""
    strings = passages.select("id", "key", "start", "passage", F.explode(F.sequence(F.lit(0), F.length("passage") - WINDOW)).alias("at"))
    strings = strings.select("id", "key", (F.col("start") + F.col("at")).alias("start"), F.substring("passage", F.col("at") + 1, F.lit(WINDOW)).alias("string"))
    least = strings.groupBy("string").agg(F.min("id").alias("least"))
    repeated = strings.join(least, "string").where(F.col("id") > F.col("least"))
    return repeated.select("id", "key", "start", (F.col("start") + WINDOW).alias("stop"))


def _merged(spans: DataFrame) -> DataFrame:
    """``id, key, packed``: the spans of every document without overlaps, as starts and ends in turn."""

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = []
            for spans in batch.column("spans"):
                spans = np.sort(spans.values.to_numpy())
                start, stop = spans >> 32, np.maximum.accumulate(spans & 0xFFFFFFFF)
                apart = np.append(True, start[1:] > stop[:-1])
                packed.append(np.stack([start[apart], stop[np.append(apart[1:], True)]], 1).astype(np.int32).tobytes())
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("key"), pa.array(packed, pa.binary())], ["id", "key", "packed"])

    # a span as one number, so that they sort by their start
    number = F.shiftleft(F.col("start").cast("long"), 32) + F.col("stop")
    return spans.groupBy("id", "key").agg(F.collect_list(number).alias("spans")).mapInArrow(merge, "id long, key long, packed binary")


def _small(table: DataFrame) -> DataFrame:
    """A stored table, marked for broadcast if it is small enough."""
    size = table.agg(F.sum(F.length("packed") + 64)).first()[0] or 0
    return F.broadcast(table) if size <= BROADCAST_BYTES else table


def drop_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", crowded: int = CROWDED) -> DataFrame:
    """Every document without the bytes that lie in a 50-byte string which a document of smaller id holds as well.

    Strings are judged on the texts as given; they never cross documents, and overlaps count. Null texts are empty. Ids are
    whole numbers; documents without one come last and do not repeat each other, and neither do rows with the same id.
    Other columns are ignored.

    Returns ``id, n_bytes, n_removed, n_spans, kept``: ``kept`` holds the remaining bytes, which may end within a character.
    """
    small_transfers(docs.sparkSession)
    number, text = F.col(id_col).cast("long"), F.coalesce(F.col(text_col), F.lit(""))
    # rows repeated with one id and text have one key, and the same spans
    texts = docs.select(
        number.alias("given"), F.coalesce(number, F.lit(NO_ID)).alias("id"), F.xxhash64(number, text).alias("key"), text.alias("text")
    )
    shared = _small(stored(_marked(_shared_stretches(texts)), "shared-stretches"))
    passages = stored(_passages(texts.drop("given").join(shared, "key")), "passages")
    many = passages.where("passage is not null").groupBy("code").count().where(F.col("count") > crowded).select("code")
    # there is at most one for so many passages
    many = F.broadcast(many)
    rest = passages.join(many, "code", "left_anti").select(*passages.columns)
    spans = rest.repartition("code").sortWithinPartitions("code").mapInArrow(_repeats, SPAN)
    spans = spans.unionByName(_repeats_one_by_one(passages.where("passage is not null").join(many, "code", "left_semi")))
    spans = _small(stored(_merged(spans), "repeated-spans"))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            kept, removed, counts, found = [], [], [], _texts(batch)
            for text, packed in zip(found, batch.column("packed").to_pylist(), strict=True):
                parts, end, n = [], 0, 0
                spans = np.frombuffer(packed or b"", np.int32).reshape(-1, 2)
                for start, stop in spans.tolist():
                    parts.append(text[end:start])
                    end, n = stop, n + stop - start
                kept.append(b"".join([*parts, text[end:]]))
                removed.append(n)
                counts.append(len(spans))
            numbers = (pa.array(x, pa.int64()) for x in (map(len, found), removed, counts))
            yield pa.RecordBatch.from_arrays([batch.column("given"), *numbers, pa.array(kept, pa.binary())], _names(REMAINDER))

    return texts.join(spans, ["id", "key"], "left").select("given", "text", "packed").mapInArrow(remove, REMAINDER)
