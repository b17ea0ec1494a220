"""Mix sources to target weights in whole blocks of words.

Every source has a target number of words.  Blocks of equal size are awarded to
sources by the highest quotients ``target / (2k - 1)`` (Sainte-Lague), shard by
shard, which gives every shard an integer quota per source.  A source's documents
stand in a seeded order and form one long stream of words; the source's blocks are
taken from the start of that stream, which starts over when it ends.

All steps are built-in functions.  Quotas come from sums per source and order
bucket; a document's place in its stream needs only the rows of its own bucket,
so a source with a third of all rows is spread over ``BUCKETS`` tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bayline.llm.text import count_words, whole_text

BUCKET_BITS = 12
BLOCK_WORDS = 16
MAX_PASSES = 3


def targets(sources: DataFrame, max_passes: int = MAX_PASSES) -> DataFrame:
    """Add ``weight`` and ``target`` to a table of (source, source_size).

    Sources in code-point order, null last, weigh 1, 2, 3, 1, 2, ...  They share
    the total size by weight, but no target is above ``max_passes`` times its
    source's size; what is cut off is shared again by weight.  In order of
    ``cap / weight`` the capped sources come first, so the level at which the
    others share is found with running sums.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    sources = sources.withColumn("weight", ((F.row_number().over(by_name) - 1) % 3 + 1).cast("double"))
    sources = sources.withColumn("__cap", F.col("source_size") * F.lit(float(max_passes)))
    everything = Window.partitionBy()
    upwards = Window.orderBy(F.col("__cap") / F.col("weight"), F.col("source").asc_nulls_last())
    earlier = upwards.rowsBetween(Window.unboundedPreceding, -1)
    onwards = upwards.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("__cap").over(earlier), F.lit(0.0))
    sources = sources.withColumn("__level", left / F.sum("weight").over(onwards))
    # The first source whose cap lies above the level, and all after it, share at that level.
    free = F.col("__cap") >= F.col("__level") * F.col("weight")
    sources = sources.withColumn("__free", F.max(free.cast("int")).over(upwards) == 1)
    sources = sources.withColumn("__level", F.max(F.when(F.col("__free"), F.struct(
        -F.col("__cap") / F.col("weight"), F.col("__level")))).over(everything)["__level"])
    return sources.withColumn("target", F.when(
        F.col("__free"), F.least(F.col("__cap"), F.col("__level") * F.col("weight"))).otherwise(F.col("__cap"))
    ).drop("__cap", "__level", "__free")


def block_quotas(sources: DataFrame, n_shards: int, block_words: int = BLOCK_WORDS) -> DataFrame:
    """Blocks per (source, shard), awarded by the highest quotients.

    ``blocks`` counts the blocks of the source in this and all earlier shards: the
    award of ``shard + 1`` shards' worth of blocks.  Rounding a share to the nearest
    integer misses the wanted number of blocks by at most half a block per source, so
    only the awards between two nearby divisors have to be compared by quotient.
    """
    everything = Window.partitionBy()
    houses = (sources.withColumns({
        "__total": F.sum("target").over(everything), "__count": F.count(F.lit(1)).over(everything)})
        .withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(n_shards - 1))))
        .withColumn("__blocks", F.floor(
            F.round(F.col("__total") / block_words) * (F.col("shard") + 1) / n_shards)))

    def share(blocks: Column) -> Column:
        part = F.when(F.col("__total") > 0, F.col("target") / F.col("__total")).otherwise(F.lit(0.0))
        return F.floor(part * F.greatest(blocks, F.lit(0.0)) + 0.5)

    spare = F.col("__count") / 2 + 1
    houses = houses.withColumns({"__low": share(F.col("__blocks") - spare), "__high": share(F.col("__blocks") + spare)})
    in_shard = Window.partitionBy("shard")
    houses = houses.withColumn("__open", F.col("__blocks") - F.sum("__low").over(in_shard))
    award = F.when(F.col("__high") > F.col("__low"), F.sequence(F.col("__low") + 1, F.col("__high")))
    ranked = houses.withColumn("__award", F.explode_outer(award)).withColumn(
        "__rank", F.row_number().over(in_shard.orderBy(
            (F.col("target") / (2 * F.col("__award") - 1)).desc_nulls_last(), F.col("source").asc_nulls_last())))
    won = F.col("__award").isNotNull() & (F.col("__rank") <= F.col("__open"))
    return ranked.groupBy("source", "shard").agg((F.first("__low") + F.sum(won.cast("long"))).alias("blocks"))


def mix_sources(docs: DataFrame, n_shards: int = 16, seed: int = 17, text_col: str = "text",
                source_col: str = "source", id_col: str = "doc_id", block_words: int = BLOCK_WORDS) -> DataFrame:
    """Add to every row how much of it the mix takes.

    New columns (replacing any of the same name): ``size`` (words of the text, null
    text: 0), ``source_size``, ``target`` (words wanted of the row's source),
    ``taken`` (words of this row in the mix, repeats counted, at most three times its
    size) and ``spans``, the taken stretches as (shard, first word, end word).  Null
    sources form a source of their own.  Rows without words, and every row of a
    corpus without words, take 0.  Rows that agree in id and text change places freely.
    """
    text = whole_text(text_col)
    order = F.xxhash64(F.col(id_col), text, F.lit(seed))
    docs = docs.drop("size", "source_size", "target", "taken", "spans").withColumns({
        "size": count_words(text), "__source": F.col(source_col), "__order": order,
        "__bucket": F.shiftrightunsigned(order, 64 - BUCKET_BITS).cast("int")})
    buckets = docs.groupBy("__source", "__bucket").agg(F.sum("size").alias("__words"))
    before = Window.partitionBy("__source").orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    buckets = buckets.withColumn("__offset", F.coalesce(F.sum("__words").over(before), F.lit(0)))
    sources = targets(buckets.groupBy(F.col("__source").alias("source")).agg(F.sum("__words").alias("source_size")))
    quotas = block_quotas(sources, n_shards, block_words).groupBy("source").agg(
        F.array_sort(F.collect_list(F.struct("shard", "blocks"))).alias("__quotas")).select(
        F.col("source").alias("__of"), "__quotas")
    sources = sources.join(quotas, F.col("source").eqNullSafe(F.col("__of"))).select(
        F.col("source").alias("__name"), "source_size", "target", "__quotas")
    buckets = buckets.join(sources, F.col("__source").eqNullSafe(F.col("__name"))).select(
        F.col("__source").alias("__name"), F.col("__bucket").alias("__place"),
        "__offset", "source_size", "target", "__quotas")

    within = Window.partitionBy("__source", "__bucket").orderBy("__order", "size").rowsBetween(
        Window.unboundedPreceding, -1)
    placed = docs.withColumn("__before", F.coalesce(F.sum("size").over(within), F.lit(0))).join(
        buckets, F.col("__source").eqNullSafe(F.col("__name")) & (F.col("__bucket") == F.col("__place")))
    start = F.col("__offset") + F.col("__before")
    wanted = F.least(F.element_at("__quotas", -1)["blocks"] * block_words, F.col("source_size") * MAX_PASSES)

    def overlap(low: Column, high: Column, turn: int) -> tuple[Column, Column]:
        at = start + F.lit(turn) * F.col("source_size")
        return F.greatest(low - at, F.lit(0)), F.least(high - at, F.col("size"))

    def stretch(turn: int):
        """What shard after shard takes of this row in one pass over the source: shard h
        holds the source's blocks from the end of shard h - 1 to its own end."""
        def of_shard(quota, i):
            since = F.when(i > 0, F.get("__quotas", i - 1)["blocks"]).otherwise(0) * block_words
            upto = F.least(quota["blocks"] * block_words, wanted)
            first, end = overlap(since, upto, turn)
            return F.struct(quota["shard"].alias("shard"), first.cast("long").alias("first"),
                            end.cast("long").alias("end"))
        return F.transform("__quotas", of_shard)

    taken = F.lit(0).cast("long")
    for turn in range(MAX_PASSES):
        first, end = overlap(F.lit(0), wanted, turn)
        taken = taken + F.greatest(end - first, F.lit(0))
    return placed.withColumns({
        "taken": taken.cast("long"),
        "spans": F.filter(F.concat(*map(stretch, range(MAX_PASSES))), lambda span: span["end"] > span["first"]),
    }).drop("__source", "__order", "__bucket", "__before", "__name", "__place", "__offset", "__quotas")


def apply_mix(mixed: DataFrame, text_col: str = "text") -> DataFrame:
    """The documents that a mix takes: each row once per whole pass, and its first
    words once more where a pass ends inside it.  Rows that are not taken go."""
    passes = F.when(F.col("size") > 0, F.floor(F.col("taken") / F.greatest(F.col("size"), F.lit(1)))).otherwise(0)
    rest = F.col("taken") - passes * F.col("size")
    # Cut before white space that follows a word, so the kept words keep their spacing.
    pieces = F.split(F.col(text_col), r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])")
    beginning = F.when(F.col("__rest") > 0, F.array_join(F.slice(pieces, 1, F.col("__rest").cast("int")), ""))
    return (mixed.withColumns({"__passes": passes, "__rest": rest})
            .withColumn(text_col, F.explode(F.concat(
                F.array_repeat(F.col(text_col), F.col("__passes").cast("int")),
                F.when(F.col("__rest") > 0, F.array(beginning)).otherwise(F.array().cast("array<string>")))))
            .drop("__passes", "__rest"))
