"""Mixing sources to target weights by Pareto order sampling.

Every source gets a share of all words by its weight, at most ``max_copies``
times its own words. The whole copies that all documents of a source get are
certain. What is missing then is an unequal-probability sample, in which a
document's inclusion probability follows its merit: documents are ranked by their
random odds divided by their inclusion odds, and taken by rising rank until the
source meets its target. A document too large for what is still missing is passed
over for later ones that fit.

No source is ever sorted as one: sizes are summed in narrow bins of the rank
first, and only the documents of the one bin where a source meets its target are
put in order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dwellspark.config import materialize
from dwellspark.llm.words import WORD_PATTERN

RANK_BINS = 4096
OUTPUTS = ("size", "source_size", "target", "copies")
WORK_COLUMNS = ("mix", "plan")


def _odds(p: Column) -> Column:
    return p / (F.lit(1.0) - p)


def source_targets(sources: DataFrame, weights: tuple[int, ...], max_copies: float) -> DataFrame:
    """Adds ``target`` and a ``number`` to one row per source with its ``source_size`` in words.

    Weights repeat over the sources in code-point order, NULL last. What a source
    can't take at ``max_copies`` times its size is shared out among the others by
    weight until none is above, one small aggregate per round.
    """
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (turn % len(weights) + 1).cast("int")).cast("double")
    rows = materialize(sources.withColumns({"number": turn, "weight": weight}), "sources")
    most = F.col("source_size") * float(max_copies)
    total = rows.agg(F.sum("source_size")).first()[0] or 0
    level, capped = 0.0, None
    while True:
        full = F.col("weight") * level >= most
        row = rows.agg(
            F.count_if(full).alias("capped"),
            F.coalesce(F.sum(F.when(full, most)), F.lit(0.0)).alias("taken"),
            F.sum(F.when(~full, F.col("weight"))).alias("open"),
        ).first()
        if row["capped"] == capped or not row["open"]:
            return rows.withColumn("target", F.least(F.col("weight") * level, most)).drop("weight")
        level, capped = (total - row["taken"]) / row["open"], row["capped"]


def _between(low: float, value: Column, high: float) -> Column:
    return F.greatest(F.lit(low), F.least(value, F.lit(high)))


def _ranked(rows: DataFrame, plans: DataFrame, max_copies: float) -> DataFrame:
    """Joins each row's ``mix`` to its source's ``plan`` and adds its rank for one more copy.

    Ranks lie between 0 and 1, evenly spread where all merits are equal. There
    are none where all documents of the source have ``max_copies`` already.
    """
    chance = _between(1e-9, F.col("mix.worth") * F.col("plan.pace"), 1 - 1e-9)
    order = _odds(F.col("mix.draw")) / _odds(chance) * _odds(_between(1e-9, F.col("plan.chance"), 1 - 1e-9))
    rank = F.when(F.col("plan.whole") + 1 <= max_copies, order / (order + 1.0))
    return rows.join(plans, F.col("mix.source").eqNullSafe(F.col("plan.source"))).withColumn("mix", F.col("mix").withField("rank", rank))


def _taken(spans: str | Column, rank: Column, size: Column) -> Column:
    """Whether a document's rank and size fall into one of the spans that its source takes."""
    return F.exists(spans, lambda x: (rank > x["after"]) & (rank < x["stop"]) & (size <= x["largest"]))


def _fill(ranks: DataFrame, open_: DataFrame) -> DataFrame:
    """Take documents of open sources by rising rank while they fit: adds where each source has to ``stop`` and what was ``filled``."""
    left = ranks.join(open_, "number").where("rank > after AND size <= largest").withColumn("bin", F.floor(F.col("rank") * RANK_BINS))
    bins = left.groupBy("number", "bin").agg(F.sum("size").alias("more"), F.first("wanted").alias("wanted"))
    bins = bins.withColumn("sum", F.sum("more").over(Window.partitionBy("number").orderBy("bin")))
    ends = bins.groupBy("number").agg(
        F.min(F.when(F.col("sum") > F.col("wanted"), F.col("bin"))).alias("bin"),
        F.coalesce(F.max(F.when(F.col("sum") <= F.col("wanted"), F.col("sum"))), F.lit(0)).alias("before"),
    )
    ends = materialize(ends, "last_bins")
    so_far = F.col("before") + F.sum("size").over(Window.partitionBy("number").orderBy("rank"))
    inside = left.join(ends, ["number", "bin"]).select("number", "rank", "size", (so_far <= F.col("wanted")).alias("fits"))
    inside = inside.groupBy("number").agg(F.min(F.when(~F.col("fits"), F.col("rank"))).alias("stop"), F.sum(F.when(F.col("fits"), F.col("size"))).alias("more"))
    found = ends.join(inside, "number", "left")
    found = found.select("number", F.coalesce("stop", F.lit(2.0)).alias("stop"), (F.col("before") + F.coalesce("more", F.lit(0))).alias("filled"))
    return open_.join(found, "number")


def _rank_spans(ranks: DataFrame, plans: DataFrame, near: float) -> DataFrame:
    """Per source ``number``, the ``spans`` of ranks that get one more copy."""
    wanted = F.col("plan.target") - F.col("plan.whole") * F.col("plan.source_size")
    start = plans.select("plan.number", wanted.alias("wanted"), (F.col("plan.target") * near).alias("close"), F.lit(-1.0).alias("after"), wanted.alias("largest"))
    open_, rounds = materialize(start, "open_sources"), []
    # Each turn ends at a document larger than what is missing, so the next one looks at smaller documents only.
    while not open_.where("wanted > close").isEmpty():
        rounds.append(materialize(_fill(ranks, open_.where("wanted > close")), "filled"))
        missing = F.col("wanted") - F.col("filled")
        open_ = rounds[-1].select("number", missing.alias("wanted"), "close", F.col("stop").alias("after"), missing.alias("largest"))
    spans = start.select("number", "wanted", "close", F.lit(0).alias("filled"), F.lit(None).cast("struct<after:double,stop:double,largest:double>").alias("span"))
    for found in rounds:
        spans = spans.unionByName(found.select("number", F.lit(0.0).alias("wanted"), "close", "filled", F.struct("after", "stop", "largest").alias("span")))
    spans = spans.groupBy("number").agg(F.collect_list("span").alias("spans"), F.sum(F.col("wanted") - F.col("filled")).alias("missing"), F.max("close").alias("close"))
    spans = materialize(spans, "spans")
    # Where nothing fits any more, one document too large may still bring the source closer to its target.
    rest = ranks.join(spans.where("missing > close"), "number").where(~_taken("spans", F.col("rank"), F.col("size")))
    rest = rest.groupBy("number", "rank").agg(F.sum("size").alias("size"), F.first("missing").alias("missing")).where("size < 2 * missing")
    last = rest.groupBy("number").agg(F.min_by("rank", F.struct(F.abs(F.col("size") - F.col("missing")), "rank")).alias("last_rank"))
    return spans.join(last, "number", "left").select("number", "spans", "last_rank")


def mix_sources(
    docs: DataFrame,
    weights: tuple[int, ...] = (1, 2, 3),
    max_copies: float = 3.0,
    merit: Column | None = None,
    near: float = 0.01,
    id_col: str = "doc_id",
    source_col: str = "source",
    text_col: str = "text",
    seed: int = 17,
) -> DataFrame:
    """Decide how many copies of each document the mix takes.

    Returns the columns of ``docs`` plus ``size`` (words), ``source_size``,
    ``target`` (words the document's source should give) and ``copies``, an int
    from 0 to ``max_copies``; input columns with these names, or named ``mix`` or
    ``plan``, are left out. ``merit`` (positive, default 1) makes one more copy of some
    documents of a source likelier than of others. Documents are added to a source until
    less than the share ``near`` of its target is missing or none of them fits.
    Draws depend only on id, text and ``seed``, so reruns agree and equal rows
    are taken alike. NULL sources form one source; NULL and empty texts have size
    0; an empty table gives an empty result.
    """
    size = F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORD_PATTERN)), F.lit(0)).cast("bigint")
    draw = (F.pmod(F.xxhash64(F.lit(seed), F.col(id_col), F.col(text_col)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    worth = (F.lit(1.0) if merit is None else merit).cast("double")
    measure = F.struct(F.col(source_col).alias("source"), size.alias("size"), draw.alias("draw"), worth.alias("worth"))
    docs = docs.select(*(c for c in docs.columns if c not in OUTPUTS + WORK_COLUMNS), measure.alias("mix"))

    rows = materialize(docs.select("mix"), "sizes")
    sums = rows.groupBy(F.col("mix.source").alias("source")).agg(
        F.sum("mix.size").alias("source_size"), F.sum(F.col("mix.size") * F.col("mix.worth")).alias("worth_size")
    )
    plans = source_targets(sums, weights, max_copies)
    plans = plans.withColumn("whole", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size") + 1e-9)).otherwise(0).cast("int"))
    chance = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size") - F.col("whole")).otherwise(0.0)
    pace = F.when(F.col("worth_size") > 0, chance * F.col("source_size") / F.col("worth_size")).otherwise(0.0)
    plans = materialize(plans.withColumns({"chance": chance, "pace": pace}).select(F.struct("*").alias("plan")), "plans")
    ranks = _ranked(rows, plans, max_copies).select("plan.number", "mix.rank", "mix.size").where("rank IS NOT NULL")
    spans = materialize(_rank_spans(materialize(ranks, "ranks"), plans, near).select(F.struct("*").alias("found")), "rank_spans")
    plans = plans.join(spans, F.col("plan.number") == F.col("found.number")).select(
        F.col("plan").withField("spans", F.col("found.spans")).withField("last_rank", F.col("found.last_rank")).alias("plan")
    )
    one_more = _taken("plan.spans", F.col("mix.rank"), F.col("mix.size")) | F.col("mix.rank").eqNullSafe(F.col("plan.last_rank")) & F.col("mix.rank").isNotNull()
    return (
        _ranked(docs, plans, max_copies)
        .withColumns(
            {
                "size": F.col("mix.size"),
                "source_size": F.col("plan.source_size"),
                "target": F.col("plan.target"),
                "copies": F.col("plan.whole") + F.coalesce(one_more, F.lit(False)).cast("int"),
            }
        )
        .drop(*WORK_COLUMNS)
    )
