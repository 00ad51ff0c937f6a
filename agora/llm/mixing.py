"""Mix sources to target weights by entropy balancing.

Every document gets a rate at which it goes into the mix. Among all rates that give every source its target of words,
those are taken that change the corpus least, in relative entropy counted by document. They are exponentials of a
multiplier of the source times the document's length, up to the most copies allowed. The multipliers are the minimum of a convex
dual, which Newton's method finds for all sources at once; each step sums over the lengths of all documents on the
cluster. Rates are then rounded to whole copies, so that within every source the rounding errors cancel.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from agora.session import new_output_dir
from agora.sources.sinks import write_table

#: Shares of the sources in order, repeated as often as needed.
WEIGHTS = (5.0, 2.0, 1.0)
#: No document is taken more often.
MOST_COPIES = 3
#: Documents that are rounded together.
GROUP = 10_000
#: How near, as a part of its target, the words of a source come before rounding.
TOLERANCE = 1e-6


def words(text: Column) -> Column:
    """How many words ASCII white space leaves in ``text``; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def with_targets(sources: DataFrame, weights: Sequence[float] = WEIGHTS, most: float = MOST_COPIES) -> DataFrame:
    """``sources`` with ``target``: the sum of ``source_size`` shared by weight, none above ``most`` times its own size.

    What exceeds that goes to the others by weight. Weights are dealt in the order of ``source``, a number from 0.
    """
    weight = F.get(F.array(*[F.lit(float(w)) for w in weights]), (F.col("source") % len(weights)).cast("int"))
    weighted = sources.withColumn("weight", weight).withColumn("limit", F.col("source_size") * float(most))
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    # Each source gets its weight times one level, or its limit; the level rises as sources reach theirs.
    level, full = -1.0, F.col("limit") <= F.col("weight") * F.lit(0.0)
    while True:
        given, open_ = weighted.agg(F.sum(F.when(full, F.col("limit")).otherwise(0.0)), F.sum(F.when(full, 0.0).otherwise(F.col("weight")))).first()
        new = (total - given) / open_ if open_ else level
        if new <= level or not open_:
            return weighted.withColumn("target", F.when(full, F.col("limit")).otherwise(F.col("weight") * max(level, 0.0))).drop("weight", "limit")
        level = new
        full = F.col("limit") <= F.col("weight") * F.lit(level)


def _rate(dual: Column, length: Column, most: float) -> Column:
    """``exp(dual * length)``, ``most`` at most."""
    return F.exp(F.least(dual * length, F.lit(float(np.log(most)))))


def with_multipliers(sources: DataFrame, lengths: DataFrame, out: str, most: float = MOST_COPIES) -> DataFrame:
    """``sources`` with ``dual``: at rates ``exp(dual * size / scale)`` the documents of a source give its target.

    ``lengths`` is ``(source, size, n)``. ``dual`` is null where all documents are taken as often as allowed. Every step
    halves what is known of a multiplier at least, where Newton's own step would leave it.
    """
    scales = lengths.groupBy("source").agg(F.try_divide(F.sum(F.col("n") * F.col("size") ** 2), F.sum(F.col("n") * F.col("size"))).alias("scale"))
    goal, limit = F.col("target"), F.col("source_size") * float(most)
    start = F.when(goal >= limit * (1 - TOLERANCE), None).when(goal > 0, F.ln(F.try_divide(goal, F.col("source_size")))).otherwise(0.0)
    rows = sources.join(scales, "source").withColumn("dual", start)
    rows = rows.withColumn("low", F.lit(None).cast("double")).withColumn("high", F.lit(None).cast("double")).withColumn("off", F.lit(1.0))
    rows, step = write_table(rows, f"{out}/0"), 0
    while True:
        live = rows.where(F.col("dual").isNotNull() & (F.col("target") > 0) & (F.abs("off") > TOLERANCE))
        if live.isEmpty():
            return rows.select(*sources.columns, "scale", "dual")
        step += 1
        length = F.col("size") / F.col("scale")
        rate, words = _rate(F.col("dual"), length, most), F.col("n") * F.col("size")
        sums = lengths.join(live.select("source", "scale", "dual"), "source").groupBy("source").agg(
            F.sum(words * rate).alias("got"), F.sum(F.when(rate < most * (1 - 1e-12), words * rate * length).otherwise(0.0)).alias("slope")
        )
        # The gradient is what there is too much of; the Hessian is diagonal and holds the slopes.
        over = F.col("got") - goal
        low, high = F.when(over < 0, F.col("dual")).otherwise(F.col("low")), F.when(over > 0, F.col("dual")).otherwise(F.col("high"))
        found = rows.join(sums, "source", "left").withColumn("low", low).withColumn("high", high).withColumn("off", F.coalesce(over / goal, "off"))
        newton = F.col("dual") - F.try_divide(F.col("got") - goal, F.col("slope"))
        inside = (newton > F.coalesce("low", F.lit(-np.inf))) & (newton < F.coalesce("high", F.lit(np.inf)))
        wider = F.when(F.col("high").isNull(), 2 * F.abs("low") + 1).when(F.col("low").isNull(), -2 * F.abs("high") - 1).otherwise((F.col("low") + F.col("high")) / 2)
        next_ = F.when(F.col("got").isNull() | (F.abs("off") <= TOLERANCE), F.col("dual")).when(inside, newton).otherwise(wider)
        rows = write_table(found.withColumn("dual", next_).drop("got", "slope"), f"{out}/{step}")


def _rounded(rows: pd.DataFrame) -> pd.DataFrame:
    """Long documents first: each makes up for the words that those before it gave too many or too few."""
    rows = rows.sort_values(["size", "id"], ascending=[False, True], kind="stable")
    whole = np.floor(rows["rate"].to_numpy() + 1e-6)
    owed, copies = 0.0, []
    for size, least, part in zip(rows["size"].tolist(), whole.tolist(), (rows["rate"].to_numpy() - whole).tolist()):
        owed += max(0.0, part) * size
        more = part > 1e-6 and 2 * owed >= size
        owed -= size * more
        copies.append(int(least) + more)
    return rows.assign(copies=copies)[["id", "source", "size", "copies"]]


def mix(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
    weights: Sequence[float] = WEIGHTS, most: int = MOST_COPIES,
) -> DataFrame:
    """``(id, size, source_size, target, copies)`` of every document.

    Sources are weighted in the order of their names by code point, the null source last. ``copies`` is how often
    the document goes into the mix, from 0 to ``most``; it depends on the documents only, so reruns agree, and rows that
    repeat an id are rounded each on its own. A null text has no words; a source without any words is taken as it is. The sizes
    of all sources together are shared out.
    """
    out = new_output_dir(docs.sparkSession, "mixing")
    sized = docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("name"), words(F.col(text_col)).alias("size"))
    sized = write_table(sized, f"{out}/sizes")
    sources = sized.groupBy("name").agg(F.sum("size").alias("source_size"), F.ceil(F.count("*") / GROUP).alias("groups"))
    number = F.row_number().over(Window.orderBy(F.asc_nulls_last("name"))) - 1  # one row for each source
    sources = write_table(with_targets(write_table(sources.withColumn("source", number), f"{out}/sources"), weights, most), f"{out}/targets")
    known = sources.select(F.col("name").alias("known"), "source", "groups")
    rows = sized.join(known, F.col("name").eqNullSafe(F.col("known")))
    lengths = write_table(rows.groupBy("source", "size").agg(F.count("*").alias("n")), f"{out}/lengths")
    tilted = with_multipliers(sources.select("source", "source_size", "target"), lengths, f"{out}/multipliers", most)
    rate = F.when(F.col("size") == 0, 1.0).when(F.col("dual").isNull(), float(most)).otherwise(_rate(F.col("dual"), F.col("size") / F.col("scale"), most))
    group = F.pmod(F.xxhash64("id"), F.col("groups"))
    rated = rows.join(tilted.select("source", "scale", "dual"), "source").select("id", "source", "size", rate.alias("rate"), group.alias("part"))
    given = rated.groupBy("source", "part").applyInPandas(_rounded, "id long, source int, size long, copies int")
    return given.join(sources.select("source", "source_size", "target"), "source").select(
        F.col("id").alias(id_col), "size", "source_size", "target", "copies"
    )
