"""Near duplicates: an exact similarity join on word n-grams with rare-first prefix filtering.

Two texts link when their sets of word shingles have a Jaccard similarity of at least ``THRESHOLD``; linked texts form
groups. The join never compares all pairs:

* *Prefix filter.* Shingles have one global order, rare ones first. Linked sets must share one of the first
  ``n - ceil(THRESHOLD * n) + 1`` shingles, so only these are joined on. Any order gives right results; frequencies come
  from a sketch of fixed size over the whole corpus, which tells what share of all shingles a common passage has.
* *Length, positional and suffix filters* discard pairs that cannot reach the overlap they need: by set sizes, by the
  places of the shared shingle, and by comparing how the sets spread over 64 hash cells.
* *One verification per pair*, of the full sets.

Only what separates groups is compared. First every text is held against one central text per shared shingle, which
merges a large group of copies with a number of pairs in proportion to its size. Then the remaining pairs across the
groups found so far are completed. Texts with equal word sequences are one node
throughout.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clearance.llm.common import small_batches, stored, texts_of, tree_sum
from clearance.operators.components import connected_components

SHINGLE = 5
#: Similarity as a fraction: 4 / 5.
NUMERATOR, DENOMINATOR = 4, 5
SKETCH_BITS = 20
CELLS = 64
STAR_ROUNDS = 1
BROADCAST_TEXTS = 2_000_000

_MULTIPLIERS = np.array(
    [0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F], np.uint64
)


def shingles(text: bytes) -> tuple[np.ndarray, int]:
    """Sorted distinct 64-bit hashes of a text's shingles, and a hash of its whole word sequence.

    Words are runs without ASCII white space, with A-Z lower-cased. A text with fewer words than a shingle has one:
    the whole sequence. A text without words has none.
    """
    words = text.lower().split()
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    sequence = xxhash.xxh3_64_intdigest(hashes.tobytes())
    if not words:
        return hashes, 0
    if len(words) < SHINGLE:
        return np.array([sequence], np.uint64), sequence
    count = len(words) - SHINGLE + 1
    mixed = hashes[:count] * _MULTIPLIERS[0]
    for k in range(1, SHINGLE):
        mixed += hashes[k : k + count] * _MULTIPLIERS[k]
    mixed ^= mixed >> np.uint64(31)
    mixed *= _MULTIPLIERS[1]
    return np.unique(mixed), sequence


def _texts(batch: pa.RecordBatch) -> list[bytes]:
    return [x or b"" for x in batch.column("text").cast(pa.binary()).to_pylist()]


def frequency_sketch(texts: DataFrame) -> np.ndarray:
    """How many of the corpus's shingles fall on each of 2 ** SKETCH_BITS hash cells."""
    cells = 1 << SKETCH_BITS

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, held, size = np.zeros(cells, np.int64), [], 0
        for batch in small_batches(batches):
            for text in _texts(batch):
                held.append((shingles(text)[0] >> np.uint64(64 - SKETCH_BITS)).astype(np.int32))
                size += len(held[-1])
                if size >= cells:
                    total += np.bincount(np.concatenate(held), minlength=cells)
                    held, size = [], 0
        total += np.bincount(np.concatenate([np.empty(0, np.int32), *held]), minlength=cells)
        yield pa.RecordBatch.from_pydict({"counts": [np.minimum(total, 2**31 - 1).astype(np.int32).tobytes()]})

    return tree_sum(texts.select("text").mapInArrow(count, "counts binary"), cells, np.int32)


def _needed(a: Column, b: Column) -> Column:
    """Shingles that sets of sizes ``a`` and ``b`` must share: at least 4/9 of their sizes' sum."""
    return F.ceil((a + b) * NUMERATOR / (NUMERATOR + DENOMINATOR))


def _profiles(texts: DataFrame, id_type: T.DataType) -> DataFrame:
    """For every document: its node, the size of its set, how it spreads over hash cells, and its prefix tokens.

    A token is a shingle's frequency followed by its hash, so that tokens sort rare ones first. Within a task, only
    the first of several equal texts carries tokens.
    """
    sketch = texts.sparkSession.sparkContext.broadcast(frequency_sketch(texts))

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequency, seen = np.clip(sketch.value, 0, (1 << 23) - 1).astype(np.uint64), set()
        for batch in small_batches(batches):
            nodes, sizes, spreads, prefixes = [], [], [], []
            for text in _texts(batch):
                hashes, node = shingles(text)
                n = len(hashes)
                nodes.append(node - (1 << 64) if node >> 63 else node)
                sizes.append(n)
                if not n or node in seen:
                    spreads.append(None)
                    prefixes.append(None)
                    continue
                seen.add(node)
                tokens = frequency[hashes >> np.uint64(64 - SKETCH_BITS)] << np.uint64(40) | hashes >> np.uint64(24)
                length = n + (-NUMERATOR * n // DENOMINATOR) + 1
                prefixes.append(np.sort(np.partition(tokens, length - 1)[:length]).astype(np.int64))
                spread = np.bincount((hashes & np.uint64(CELLS - 1)).astype(np.int64), minlength=CELLS)
                spreads.append(np.minimum(spread, 65535).astype("<u2").tobytes())
            columns = [batch.column("id"), pa.array(nodes, pa.int64()), pa.array(sizes, pa.int32())]
            columns += [pa.array(spreads, pa.binary()), pa.array(prefixes, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, ["id", "node", "n", "spread", "tokens"])

    kinds = {"id": id_type, "node": T.LongType(), "n": T.IntegerType(), "spread": T.BinaryType(), "tokens": T.ArrayType(T.LongType())}
    return texts.mapInArrow(profile, T.StructType([T.StructField(k, v) for k, v in kinds.items()]))


def _possible(a: str, b: str) -> Column:
    """Length and positional filter for two rows that share a token.

    At the first shared token of a pair, the sets can share no more than that token and the shorter rest after it.
    """
    size_a, size_b = F.col(f"{a}.n"), F.col(f"{b}.n")
    rest = F.least(size_a - F.col(f"{a}.at"), size_b - F.col(f"{b}.at"))
    fits = (DENOMINATOR * F.least(size_a, size_b) >= NUMERATOR * F.greatest(size_a, size_b))
    return fits & (rest >= _needed(size_a, size_b))


def _across_groups(rows: DataFrame) -> DataFrame:
    """Possible pairs ``x, y`` of rows ``token, node, n, at, group`` that share a token but not a group.

    The groups of a token are paired first, so a large group is never held against itself. Pairs of groups whose
    sizes and places rule out every pair of rows are left out, and ``x`` comes from the group with fewer rows.
    """
    groups = rows.groupBy("token", "group").agg(
        F.count("*").alias("rows"), F.min("n").alias("least"), F.max("n").alias("most"), F.max(F.col("n") - F.col("at")).alias("rest")
    )
    fits = (DENOMINATOR * F.col("g.most") >= NUMERATOR * F.col("h.least")) & (DENOMINATOR * F.col("h.most") >= NUMERATOR * F.col("g.least"))
    fits &= F.least("g.rest", "h.rest") >= _needed(F.col("g.least"), F.col("h.least"))
    fits &= F.struct("g.rows", "g.group") < F.struct("h.rows", "h.group")
    sides = groups.alias("g").join(groups.alias("h"), (F.col("g.token") == F.col("h.token")) & fits)
    sides = sides.select("g.token", "g.group", F.col("h.group").alias("other"))
    x, y = rows.join(sides, ["token", "group"]).alias("x"), rows.alias("y")
    return x.join(y, (F.col("x.token") == F.col("y.token")) & (F.col("x.other") == F.col("y.group")) & _possible("x", "y"))


def _after_suffix_filter(pairs: DataFrame, spreads: DataFrame) -> DataFrame:
    """Pairs ``a, b`` whose sets differ by no more than allowed, judged by their counts in hash cells."""
    a = spreads.select(F.col("node").alias("a"), F.col("n").alias("n_a"), F.col("spread").alias("spread_a"))
    b = spreads.select(F.col("node").alias("b"), F.col("n").alias("n_b"), F.col("spread").alias("spread_b"))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            one, two = (
                np.frombuffer(b"".join(batch.column(c).to_pylist()), "<u2").reshape(-1, CELLS).astype(np.int32)
                for c in ("spread_a", "spread_b")
            )
            total = batch.column("n_a").to_numpy().astype(np.int64) + batch.column("n_b").to_numpy()
            needed = -(-NUMERATOR * total // (NUMERATOR + DENOMINATOR))
            possible = np.abs(one - two).sum(1) <= total - 2 * needed
            yield batch.select(["a", "b"]).filter(pa.array(possible))

    return pairs.join(a, "a").join(b, "b").mapInArrow(keep, "a long, b long")


def _verified(pairs: DataFrame, texts: DataFrame, members: DataFrame) -> DataFrame:
    """Of the pairs ``a, b``, those whose full shingle sets are similar enough."""
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    ids = stored(members.join(wanted, "node").groupBy("node").agg(F.min("id").alias("wanted")).select("wanted").distinct(), "compared")
    if ids.count() <= BROADCAST_TEXTS:
        ids = F.broadcast(ids)

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            found = [shingles(text) for text in _texts(batch)]
            nodes = [node - (1 << 64) if node >> 63 else node for _, node in found]
            held = pa.array([hashes.tobytes() for hashes, _ in found], pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(nodes, pa.int64()), held], ["node", "held"])

    # a text that only rows without an id hold is found by its null
    held = texts.join(ids, F.col("id").eqNullSafe(F.col("wanted")), "left_semi").mapInArrow(sets, "node long, held binary")
    # a repeated or null id may bring in other texts; they match no pair
    held = stored(held.groupBy("node").agg(F.first("held").alias("held")), "shingle-sets")

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            linked = []
            for one, two in zip(batch.column("held_a"), batch.column("held_b"), strict=True):
                x, y = np.frombuffer(one.as_buffer(), np.uint64), np.frombuffer(two.as_buffer(), np.uint64)
                both = np.concatenate([x, y])
                both.sort(kind="stable")
                shared = int((both[1:] == both[:-1]).sum())
                linked.append(DENOMINATOR * shared >= NUMERATOR * (len(x) + len(y) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

    a, b = (held.select(F.col("node").alias(x), F.col("held").alias(f"held_{x}")) for x in "ab")
    return pairs.join(a, "a").join(b, "b").mapInArrow(verify, "a long, b long")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The near-duplicate group of every document: ``id, n_shingles, component``.

    ``component`` is the smallest id that can be reached over links, the document's own included. Null texts count as
    empty; a text without words has no shingles and links with nothing, not even another empty text. Repeated rows
    are copies of each other. A null id takes part but is never the smallest unless alone. Other columns are ignored.
    Texts are told apart by 64-bit hashes.
    """
    texts = texts_of(docs, id_col, text_col)
    profiles = stored(_profiles(texts, docs.schema[id_col].dataType), "shingle-profiles")
    members = profiles.select("id", "node", "n")

    # rows of prefix tokens that different texts share
    # a count is all that the first look at the tokens moves; copies of one text in several tasks let a few more through
    tokens = profiles.select("node", "n", F.posexplode("tokens").alias("at", "token"))
    several = tokens.groupBy("token").count().where("count > 1").select("token")
    shared = tokens.join(several, "token", "left_semi").select("token", "node", "n", "at").distinct()
    shared = stored(shared, "shared-tokens")
    # texts that share most of their prefix are the most central of their group
    nodes = shared.groupBy("node").agg(F.first("n").alias("n"), (F.count("*") / F.first("n")).alias("central"))
    spreads = profiles.where("spread is not null").join(nodes.select("node", "central"), "node")
    spreads = stored(spreads.groupBy("node").agg(*(F.first(c).alias(c) for c in ("n", "spread", "central"))), "set-spreads")

    groups = spreads.select("node", F.col("node").alias("group"))
    links = None
    tried = None
    for turn in range(STAR_ROUNDS + 1):
        rank = F.col("central") if turn == 0 else F.xxhash64("node", F.lit(turn)).cast("double")
        rows = shared.join(groups, "node").join(spreads.select("node", rank.alias("rank")), "node")
        apart = rows.groupBy("token").agg(
            F.min("group").alias("low"), F.max("group").alias("high"), F.max(F.struct("rank", "node", "n", "at", "group")).alias("hub")
        ).where("low != high")
        if turn < STAR_ROUNDS:
            hubs = apart.select("token", "hub.node", "hub.n", "hub.at", "hub.group").alias("y")
            pairs = rows.alias("x").join(hubs, "token").where((F.col("x.group") != F.col("y.group")) & _possible("x", "y"))
        else:
            rows = stored(rows.join(apart.select("token"), "token", "left_semi"), "open-tokens")
            pairs = _across_groups(rows)
        pairs = pairs.select(F.least("x.node", "y.node").alias("a"), F.greatest("x.node", "y.node").alias("b")).distinct()
        if tried is not None:
            pairs = pairs.join(tried, ["a", "b"], "left_anti")
        pairs = stored(_after_suffix_filter(pairs, spreads), "candidate-pairs")
        if pairs.isEmpty():
            continue
        tried = pairs if tried is None else tried.unionByName(pairs)
        found = stored(_verified(pairs, texts, members), "links")
        links = found if links is None else links.unionByName(found)
        edges = links.select(F.col("a").alias("src"), F.col("b").alias("dst"))
        groups = stored(connected_components(spreads.select("node"), edges, "node", "group"), "groups")

    # copies of one text share its node; a node without shared tokens is a group of its own
    grouped = members.join(groups, "node", "left").select("id", "n", F.coalesce("group", "node").alias("group"))
    smallest = grouped.where("n > 0").groupBy("group").agg(F.min("id").alias("component"))
    return grouped.join(smallest, "group", "left").select(
        "id",
        F.col("n").cast("long").alias("n_shingles"),
        F.when(F.col("n") > 0, F.col("component")).otherwise(F.col("id")).alias("component"),
    )


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents with one of each near-duplicate group, the one of smallest id; all columns are kept.

    Ids are taken as unique, as they are once exact duplicates are gone. Documents without words stay.
    """
    found = near_duplicates(docs, id_col, text_col)
    dropped = found.where(F.col("id") != F.col("component")).select(F.col("id").alias("dropped_id"))
    return docs.join(dropped, F.col(id_col) == F.col("dropped_id"), "left_anti")
