"""Mixing sources to target weights by Poisson replication.

Each source gets a mean repetition rate: its target share of the mixed corpus over its present share, both measured in
UTF-8 bytes. Every document then draws its number of copies from a Poisson distribution with that mean, by inverting
the distribution at a uniform number hashed from seed and document. The copies are dealt out and ordered by another
hash, a global shuffle. Draws depend on nothing but seed, id and text, so a recomputed task repeats them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clearance.session import ensure_checkpoint_dir

BROADCAST_SOURCES = 100_000


def _uniform(*parts: Column) -> Column:
    """A number strictly between 0 and 1 from a hash of the parts."""
    return (F.shiftrightunsigned(F.xxhash64(*parts), 11).cast("double") + 0.5) * F.lit(2.0**-53)


def _poisson_steps(rate: Column) -> Column:
    """Cumulative Poisson probabilities of 0, 1, 2, ... up to where the rest no longer shows in a double."""
    last = (rate + 12 * F.sqrt(rate) + 30).cast("int")
    zero = F.struct((-rate).alias("log_p"), F.exp(-rate).alias("total"), F.array(F.exp(-rate)).alias("steps"))

    def step(state: Column, k: Column) -> Column:
        log_p = state["log_p"] + F.log(rate / k)
        total = state["total"] + F.exp(log_p)
        return F.struct(log_p.alias("log_p"), total.alias("total"), F.concat(state["steps"], F.array(total)).alias("steps"))

    return F.when(rate > 0, F.aggregate(F.sequence(F.lit(1), last), zero, step, lambda s: s["steps"])).otherwise(
        F.array(F.lit(1.0))
    )


def repetition_rates(
    docs: DataFrame, weights: dict[str | None, float] | None = None, temperature: float = 0.5,
    source_col: str = "source", text_col: str = "text",
) -> DataFrame:
    """Mean number of copies for each source: ``source, bytes, rate``.

    ``weights`` gives relative target shares by source; sources it leaves out get none. Without it, a source's
    target share is its present share to the power ``temperature``, which lifts small sources. The mixed corpus is as
    large as the given one on average. A null source is a source of its own.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    sizes = docs.groupBy(F.col(source_col).alias("source")).agg(
        F.sum(F.coalesce(F.octet_length(text_col), F.lit(0)) + 1).alias("bytes")
    )
    if weights is None:
        target = F.pow(F.col("bytes").cast("double"), F.lit(temperature))
    else:
        target = F.lit(0.0)
        for name, weight in weights.items():
            target = F.when(F.col("source").eqNullSafe(F.lit(name)), F.lit(float(weight))).otherwise(target)
    sizes = sizes.withColumn("target", target).checkpoint()
    all_bytes, all_targets = sizes.agg(F.sum("bytes"), F.sum("target")).first()
    scale = (all_bytes or 0) / all_targets if all_targets else 0.0
    return sizes.select("source", "bytes", (F.col("target") * scale / F.col("bytes")).alias("rate"))


def mix_sources(
    docs: DataFrame, weights: dict[str | None, float] | None = None, temperature: float = 0.5, seed: int = 17,
    id_col: str = "doc_id", source_col: str = "source", text_col: str = "text", copy_col: str | None = None,
) -> DataFrame:
    """The documents, each repeated or left out by a Poisson draw at its source's rate, in a global random order.

    All columns are kept; ``copy_col`` names a column to add that numbers the copies of a document from 0. Null ids
    and texts take part like others; repeated rows with the same id and text draw the same number of copies. An empty
    table stays empty.
    """
    rates = repetition_rates(docs, weights, temperature, source_col, text_col)
    rates = rates.select(F.col("source").alias("rate_source"), _poisson_steps(F.col("rate")).alias("steps")).checkpoint()
    if rates.count() <= BROADCAST_SOURCES:
        rates = F.broadcast(rates)
    key = [F.lit(seed), F.col(id_col), F.col(text_col)]
    rows = docs.select(F.struct("*").alias("row"), F.col(source_col).alias("row_source"), F.xxhash64(*key).alias("draw"))
    joined = rows.join(rates, F.col("row_source").eqNullSafe(F.col("rate_source")))
    uniform = _uniform(F.col("draw"))
    copies = F.size(F.filter("steps", lambda p: p < uniform))
    numbered = joined.withColumn("copies", copies).where("copies > 0").select(
        "row", "draw", F.explode(F.sequence(F.lit(0), F.col("copies") - 1)).alias("copy")
    )
    place = F.xxhash64(F.lit(seed + 1), "draw", "copy")
    shuffled = numbered.withColumn("place", place).repartition("place").sortWithinPartitions("place")
    return shuffled.select("row.*", *([F.col("copy").alias(copy_col)] if copy_col else []))
