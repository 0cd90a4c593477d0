"""Mix sources to target shares of words by entropy balancing.

Document rates stay as close to 1 as the targets allow, in the sense of
relative entropy.  Their dual solution is exponential: ``exp(tilt * size)``,
up to a limit, with one tilt for each source.  Newton steps over the whole
corpus find the tilts; rates are then rounded into whole copies.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from subflow.llm.storage import stored

WORD = r"[^\x20\x09-\x0D]+"
TOLERANCE = 1e-7
STEPS = 60
# Documents of one source that are rounded in one task.
GROUP_DOCS = 4_000


def document_columns() -> list[Column]:
    """``doc_id``, ``source`` and ``size``, the number of words; 0 for NULL texts."""
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("bigint")
    return [F.col("doc_id"), F.col("source").cast("string").alias("source"), size.alias("size")]


def source_targets(sizes: DataFrame, weights: Sequence[int], share: float, most: float) -> DataFrame:
    """Target words of every source, one row each.

    In order of name, NULL last, sources take the ``weights`` in turn and split
    ``share`` times all words by them.  No target exceeds ``most`` times the
    words of its source; what is left over goes to the others by weight.  That
    is the level ``t`` at which the smaller of ``t * weight`` and the cap adds
    up to the whole: sources are filled in order of cap per weight.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.sum(F.col("size").cast("double") ** 2).alias("squares"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    cycle = F.array(*map(F.lit, weights))
    sources = sources.withColumn("place", place).withColumn("weight", F.get(cycle, (F.col("place") - 1) % len(weights)))
    sources = sources.withColumn("cap", F.col("source_size") * F.lit(float(most)))
    by_cap = Window.orderBy(F.col("cap") / F.col("weight"), "place")
    all_rows = by_cap.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    filled = F.coalesce(F.sum("cap").over(by_cap.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(by_cap.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    level = (F.sum("source_size").over(all_rows) * F.lit(float(share)) - filled) / open_weight
    leveled = sources.withColumn("level", level)
    fits = F.when(F.col("level") * F.col("weight") <= F.col("cap"), F.col("level"))
    leveled = leveled.withColumn("level", F.first(fits, ignorenulls=True).over(all_rows))
    target = F.least("cap", F.coalesce(F.col("level") * F.col("weight"), F.col("cap")))
    return stored(leveled.select("source", "place", "source_size", "squares", target.alias("target")), "sources")


def tilts(sizes: DataFrame, sources: DataFrame, most: float) -> DataFrame:
    """``sources`` with the ``tilt`` that brings each to its target.

    Documents count by (source, size), so a step reads as many rows as there
    are distinct sizes, and adds them up before it shuffles.  A step that
    leaves the interval known to hold the solution is replaced by its middle.
    A source whose target is the limit for all its documents has no finite
    tilt; it gets NULL.
    """
    unit = F.try_divide("squares", F.col("source_size"))
    open_ = sources.where(F.col("target").between(F.lit(1e-9), F.col("source_size") * (most * (1 - 1e-9)))).withColumn("unit", unit)
    counts = sizes.where("size > 0").groupBy("source", "size").count()
    counts = counts.join(open_.select(F.col("source").alias("s"), "place", "unit"), F.col("source").eqNullSafe(F.col("s")))
    counts = stored(counts.select("place", (F.col("size") / F.col("unit")).alias("x"), (F.col("size") * F.col("count")).alias("words")), "size-counts")
    state = open_.select("place", "target", F.log(F.try_divide("target", F.col("source_size"))).alias("tilt"), F.lit(-1e6).alias("low"), F.lit(1e6).alias("high"))
    for _ in range(STEPS):
        rate = F.exp(F.least(F.col("tilt") * F.col("x"), F.lit(100.0)))
        taken = counts.join(state.select("place", "tilt"), "place").groupBy("place").agg(
            F.sum(F.col("words") * F.least(rate, F.lit(float(most)))).alias("taken"),
            F.sum(F.when(rate < most, F.col("words") * F.col("x") * rate).otherwise(0.0)).alias("slope"),
        )
        off = F.log(F.greatest("taken", F.lit(1e-300)) / F.col("target"))
        new = F.col("tilt") - F.col("off") * F.col("taken") / F.nullif("slope", F.lit(0.0))
        state = (
            state.join(taken, "place").withColumn("off", off)
            .withColumn("low", F.when(F.col("off") < 0, F.col("tilt")).otherwise(F.col("low")))
            .withColumn("high", F.when(F.col("off") > 0, F.col("tilt")).otherwise(F.col("high")))
            .withColumn("new", new)
            .withColumn("new", F.when((F.col("new") > F.col("low")) & (F.col("new") < F.col("high")), F.col("new")).otherwise((F.col("low") + F.col("high")) / 2))
            .withColumn("tilt", F.when(F.abs("off") < TOLERANCE, F.col("tilt")).otherwise(F.col("new")))
        )
        state = stored(state.select("place", "target", "tilt", "low", "high", "off"), "tilts")
        if (state.agg(F.max(F.abs("off"))).first()[0] or 0) < TOLERANCE:
            break
        state = state.drop("off")
    found = state.select("place", (F.round("tilt", 9)).alias("tilt"))
    return sources.withColumn("unit", unit).join(found, "place", "left")


def mix(docs: DataFrame, weights: Sequence[int] = (3, 1, 2), share: float = 1.5, most: float = 2.0) -> DataFrame:
    """How many copies of each document the mix takes.

    Returns for each row of ``docs`` its ``doc_id``, ``source``, ``size``,
    ``source_size``, ``target`` (words wanted of its source), ``rate`` and
    ``copies`` (0 up to ``most``).  Documents without words have rate 1 and
    are taken once.  Within groups of a source, longest documents first, each
    rate is rounded to the side that keeps the words taken nearest to the words
    due, so a source misses its target by little more than its short documents.
    A large source is rounded in several groups, dealt by a hash of ``doc_id``.
    """
    sizes = stored(docs.select(*document_columns()), "document-words")
    sources = tilts(sizes, source_targets(sizes, weights, share, most), most)
    groups = F.ceil(F.col("n") / GROUP_DOCS)
    sources = sources.join(sizes.groupBy(F.col("source").alias("s")).agg(F.count("*").alias("n")), F.col("source").eqNullSafe(F.col("s")))
    sources = sources.select(F.col("source").alias("s"), "place", "source_size", "target", "unit", "tilt", groups.alias("groups"))
    tilted = F.least(F.exp(F.least(F.col("tilt") * F.col("size") / F.col("unit"), F.lit(100.0))), F.lit(float(most)))
    rate = F.when(F.col("size") == 0, 1.0).when(F.col("tilt").isNull(), F.lit(float(most))).otherwise(F.round(tilted, 9))
    rows = sizes.join(sources, F.col("source").eqNullSafe(F.col("s"))).select(
        "doc_id", "source", "size", "source_size", "target", rate.alias("rate"),
        "place", F.pmod(F.xxhash64("doc_id"), F.col("groups")).alias("part"),
    )

    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by([("size", "descending"), ("doc_id", "ascending")])
        due, copies = 0.0, []
        for size, rate in zip(table["size"].to_pylist(), table["rate"].to_pylist(), strict=True):
            due += rate * size
            n = int(rate)
            n += n < rate and due - n * size > size / 2
            due -= n * size
            copies.append(n)
        return table.drop_columns(["place", "part"]).append_column("copies", pa.array(copies, pa.int32()))

    kind = rows.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, source string, size bigint, source_size bigint, target double, rate double, copies int"
    return rows.groupBy("place", "part").applyInArrow(run, schema)


def repeated(docs: DataFrame, copies: DataFrame) -> DataFrame:
    """``docs``, with all columns, each row as often as the mix takes it.

    Rows that agree in ``doc_id``, source and size count as one document and
    are all taken as often as the one that is taken most.
    """
    keys = ["k_id", "k_source", "k_size"]
    taken = copies.groupBy(*(F.col(c).alias(k) for c, k in zip(("doc_id", "source", "size"), keys, strict=True))).agg(F.max("copies").alias("copies"))
    own = dict(zip(keys, document_columns(), strict=True))
    rows = docs.select(F.struct(*docs.columns).alias("row"), *(c.alias("own_" + k) for k, c in own.items()))
    same = [F.col("own_" + k).eqNullSafe(F.col(k)) for k in keys]
    return rows.join(taken.where("copies > 0"), same).select(F.explode(F.array_repeat("row", F.col("copies"))).alias("row")).select("row.*")
