"""Mixing sources to target weights by a low-discrepancy schedule.

The mix is a row of slots of equally many words. Slot n has the point
n * golden ratio (its fraction), which falls on a source by cumulative weights:
every stretch of the schedule, however short, then has the sources in their
weights. The k-th slot of a source takes the k-th block of its words, read from
its documents in shuffled order, and once more in another order when the source
is used up.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from tillflow.config import written
from tillflow.llm.ordering import running_totals

WORD = r"[^\x20\x09-\x0D]+"
# The golden ratio's fraction in steps of 2**-31: exact in whole numbers.
STEPS = 1 << 31
GOLDEN = 1327217885
# Slots of a small mix, and the most words in a slot of a large one.
SLOTS = 1 << 20
SLOT_WORDS = 4096
# Parts of the weight range by which slots find their source.
BINS = 4096


def word_count(text: Column) -> Column:
    """Number of words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame, weights: tuple[int, ...], share: float, most: int) -> DataFrame:
    """(name, source_size, target) of each source of (name, size) rows.

    Sources in the order of their names have ``weights`` in turn and share
    ``share`` times all words. None gets more than ``most`` times its own;
    what is left over goes to the others by weight.
    """
    sources = sizes.groupBy("name").agg(F.sum("size").alias("source_size"))
    placed = running_totals(sources.select("*", F.lit("").alias("all"), F.lit(1).alias("one")), "all", ["name"], "one")
    turn = F.element_at(F.array(*map(F.lit, weights)), (F.col("before") % len(weights) + 1).cast("int"))
    known = written(placed.select("name", "source_size", turn.cast("double").alias("weight")), "sources")
    total = share * (known.agg(F.sum("source_size")).first()[0] or 0)
    limit, level, full = most * F.col("source_size"), 0.0, -1
    while True:
        # A source is full where its share of the rest is above its limit.
        over = limit <= level * F.col("weight")
        now, filled, weight = known.agg(F.count_if(over), F.sum(F.when(over, limit).otherwise(0)), F.sum(F.when(~over, F.col("weight")))).first()
        if now == full or not weight:
            break
        full, level = now, (total - filled) / weight
    target = F.when(limit <= F.lit(level) * F.col("weight"), limit.cast("double")).otherwise(F.lit(level) * F.col("weight"))
    return known.select("name", "source_size", target.alias("target"))


def _schedule(targets: DataFrame, slots: int) -> DataFrame:
    """(slot, name, block): the source of every slot, and which of the source's
    blocks it takes."""
    placed = running_totals(targets.select("name", F.round(F.col("target") * 1000).cast("bigint").alias("part"), F.lit("").alias("all")), "all", ["name"], "part")
    whole = max(placed.agg(F.sum("part")).first()[0] or 0, 1)
    ranges = placed.where("part > 0").select("name", (F.col("before") / whole).alias("low"), ((F.col("before") + F.col("part")) / whole).alias("high"))
    bins = F.sequence(F.floor(F.col("low") * BINS), F.floor(F.col("high") * BINS))
    points = targets.sparkSession.range(slots).select(F.col("id").alias("slot"), (F.pmod(F.col("id") % STEPS * GOLDEN, F.lit(STEPS)) / STEPS).alias("point"))
    met = (points.withColumn("bin", F.floor(F.col("point") * BINS)).join(ranges.withColumn("bin", F.explode(bins)), "bin")
           .where((F.col("point") >= F.col("low")) & (F.col("point") < F.col("high"))))
    ranked = running_totals(met.select("slot", "name", F.lit(1).alias("one")), "name", ["slot"], "one")
    return ranked.select("slot", "name", F.col("before").alias("block"))


def mixed(documents: DataFrame, weights: tuple[int, ...], share: float = 1.5, most: int = 2, seed: int = 0) -> tuple[DataFrame, DataFrame]:
    """The mix of all documents, and what it takes of each.

    The mix has one row for each piece of a document in a slot: ``slot``,
    ``row``, ``doc_id``, ``first`` (the word of the document that the piece
    begins with, from 0) and ``words``; read in the order of slots it is the
    training order. The second table has one row per document: ``row``,
    ``doc_id``, ``size``, ``source_size``, ``target`` (its source's) and
    ``taken``, the words of it in the mix, repeats counted.

    Documents without a source form one of their own, which comes last. Null
    texts have no words; without any words the mix is empty. No document is
    taken more than ``most`` times. Repeated rows count as documents of their
    own. The same rows and ``seed`` always give the same mix.
    """
    name = F.coalesce(F.concat(F.lit("="), "source"), F.lit("~"))  # null sorts last
    sizes = written(documents.select(F.monotonically_increasing_id().alias("row"), "doc_id", name.alias("name"), word_count(F.col("text")).alias("size")), "sizes")
    targets = written(source_targets(sizes, weights, share, most), "targets")
    total = int(targets.agg(F.sum("target")).first()[0] or 0)
    slot_words = max(1, min(total // SLOTS, SLOT_WORDS))
    slots = _schedule(targets, -(-total // slot_words))
    # Each time a source is read it has another order. Its words are numbered on.
    times = F.explode(F.sequence(F.lit(0), F.lit(most - 1))).alias("time")
    read = sizes.where("size > 0").join(targets, "name").select("row", "doc_id", "name", "size", "source_size", "target", times)
    read = read.where(F.col("time") * F.col("source_size") < F.col("target") + 8 * slot_words).withColumn("shuffled", F.xxhash64("doc_id", "time", F.lit(seed)))
    placed = running_totals(read, "name", ["time", "shuffled", "doc_id", "size", "row"], "size")
    blocks = F.explode(F.sequence(F.floor(F.col("before") / slot_words), F.floor((F.col("before") + F.col("size") - 1) / slot_words)))
    pieces = placed.select("name", "row", "doc_id", "before", "size", blocks.alias("block")).join(slots, ["name", "block"])
    begin, end = F.greatest("before", F.col("block") * slot_words), F.least(F.col("before") + F.col("size"), (F.col("block") + 1) * slot_words)
    mix = written(pieces.select("slot", "row", "doc_id", (begin - F.col("before")).alias("first"), (end - begin).alias("words")), "mix")
    taken = mix.groupBy("row").agg(F.sum("words").alias("taken"))
    report = sizes.join(targets, "name").join(taken, "row", "left").select(
        "row", "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("bigint").alias("taken"))
    return mix, report
