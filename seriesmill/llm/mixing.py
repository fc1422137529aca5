"""Mix a corpus's sources to target weights by capped water-filling, in built-in functions only.

The sources share a budget of words by weight. One that would need more than the allowed epochs is clamped, and the
others share its excess, until all targets are feasible. A source with a target of 1.3 epochs then gives each document
once, and a second time those that make up the first 30% of its words in a seeded random order.

That order is cut into sections, and those into lots. Running sums go over a source's sections, a section's lots and a
lot's documents, so no task sees a whole source; and only totals are collected, so there may be any number of sources.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seriesmill.llm.frames import (
    document_key,
    lasting,
    quoted_col,
    text_or_empty,
    workspace,
)
from seriesmill.operators.keyed import repartition_if_small, union_by_name
from seriesmill.operators.ordering import with_row_number
from seriesmill.sources.scratch import materialize

_WORD = r"[^\x20\x09-\x0D]+"
# The sections of a source, and the lots of a section.
_PARTS = 256


@dataclass(frozen=True)
class MixConfig:
    """``budget`` is the mix's size as a multiple of the corpus's; no source is used more than ``max_epochs`` times."""

    budget: float = 1.0
    max_epochs: float = 4.0
    seed: int = 0

    def __post_init__(self) -> None:
        if not (self.budget >= 0 and self.max_epochs >= 0):
            raise ValueError("budget and max_epochs must not be negative")


def cyclic_weights(
    docs: DataFrame, cycle: Sequence[float], source_column: str = "source"
) -> DataFrame:
    """Each ``source`` with a ``weight``: the values of ``cycle`` in turn, by code point and with null last."""
    sources = docs.select(
        quoted_col(source_column).cast("string").alias("source")
    ).distinct()
    turn = (F.col("turn") - 1) % len(cycle)
    weight = F.lit([float(value) for value in cycle])[turn.cast("int")]
    return with_row_number(sources, [F.asc_nulls_last("source")], "turn").select(
        "source", weight.alias("weight")
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    mix: MixConfig = MixConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """One row per row of ``docs``: its id, ``source``, ``size``, ``source_size``, ``target`` and ``copies``.

    Sizes are in words; a null or blank text has none. ``weights`` has the columns ``source`` and ``weight``. Null is a
    source like any other, one without a positive weight or without words gets no copies, and weights listed twice add
    up. If every source is clamped, the mix stays below its budget. The words taken miss a source's target by at most
    half a document, however long, and the same seed takes the same documents. Repeated rows all count, and as many
    of them are taken as fit. Ids may be null, an empty table gives no rows, and other columns are ignored.
    """
    sized, keys = _build_plan(docs, weights, mix, id_column, text_column, source_column)
    repeated = sized.select("document").join(
        lasting(keys.filter("rows > 1"), "mix-repeats"), "document"
    )
    plan = union_by_name(keys.filter("rows = 1"), repeated.filter("extra = 0"))
    if not keys.filter("extra > 0").isEmpty():
        straddling = _assign_extra_copies(repeated.filter("extra > 0"))
        plan = union_by_name(
            plan, straddling.withColumn("copies", F.expr("copies + int(more)"))
        )
    return plan.select(
        F.col("document.id").alias(id_column),
        "source",
        "size",
        "source_size",
        "target",
        "copies",
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    mix: MixConfig = MixConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """Each row of ``docs``, with all its columns, as often as ``plan_mix`` takes it.

    Along a source's random order the copies fall once at most, and by one. So the texts aren't joined to the plan, only
    to the last draw with the most copies in their section. Unless there are very many sources, no text is shuffled.
    """
    (_, plan), draw = _build_plan(
        docs, weights, mix, id_column, text_column, source_column
    ), _random_sort_key(mix.seed)
    section = F.floor(draw["lot"] / _PARTS).alias("section")
    cuts = plan.groupBy(_source_join_key("source"), section).agg(
        F.max(F.struct("copies", draw.alias("draw"))).alias("cut")
    )
    key = document_key(id_column, text_column, source_column)
    rows = docs.select(
        key, _source_join_key(source_column), F.struct("*").alias("row")
    ).select("*", section)
    taken = rows.join(lasting(cuts, "mix-cuts"), ["pool", "section"])
    copies = F.col("cut.copies").cast("int") - (draw > F.col("cut.draw")).cast("int")
    mixed = taken.select("row", F.explode(F.array_repeat(F.lit(True), copies))).select(
        "row"
    )
    if not (straddling := plan.filter("extra > 0")).isEmpty():
        equals = rows.join(lasting(straddling, "mix-repeats"), "document")
        mixed = mixed.union(
            _assign_extra_copies(equals, F.xxhash64(F.to_json("row")))
            .filter("more")
            .select("row")
        )
    return mixed.select("row.*")


def _assign_extra_copies(equals: DataFrame, *order: Column) -> DataFrame:
    """Mark ``extra`` of each document's equal ``rows`` for one copy ``more``. Their numbers are consecutive."""
    apart = materialize(
        equals.withColumn("apart", F.monotonically_increasing_id()), "equal-rows"
    )
    return with_row_number(apart, ["document", *order, "apart"], "number").withColumn(
        "more", F.expr("number % rows < extra")
    )


def _source_join_key(source: str) -> Column:
    """Wrapped in a struct, the null source joins like any other."""
    return F.struct(quoted_col(source).cast("string").alias("source")).alias("pool")


def _random_sort_key(seed: int) -> Column:
    """The place of a ``document`` in its source's random order, which begins with its ``lot``."""
    chance = F.xxhash64(F.lit(seed), "document")
    return F.struct(
        F.pmod(chance, F.lit(_PARTS**2)).alias("lot"),
        chance.alias("chance"),
        "document",
    )


def _build_plan(
    docs: DataFrame,
    weights: DataFrame,
    mix: MixConfig,
    id_column: str,
    text: str,
    source: str,
) -> tuple[DataFrame, DataFrame]:
    """The ``document`` key of every row, and one row for each key as it is ``_drawn``."""
    inputs = docs.select(
        document_key(id_column, text, source),
        _source_join_key(source),
        text_or_empty(text).alias("text"),
    )
    size = F.regexp_count("text", F.lit(_WORD)).cast("long").alias("size")
    lot = _random_sort_key(mix.seed)["lot"].alias("lot")
    positive = weights.filter("weight > 0 AND NOT isnan(weight)")
    pool_weights = positive.groupBy(_source_join_key("source")).agg(
        F.sum("weight").cast("double").alias("weight")
    )
    with workspace(docs.sparkSession):
        sized = lasting(
            repartition_if_small(inputs).select("document", "pool", size, lot), "sizes"
        )
        totals = sized.groupBy("pool").agg(F.sum("size").alias("source_size"))
        sources = materialize(
            totals.join(pool_weights, "pool", "left").fillna(0.0, "weight"), "sources"
        )
        return sized, lasting(
            _assign_copy_counts(sized, _water_fill_targets(sources, mix), mix.seed),
            "mix",
        )


def _water_fill_targets(sources: DataFrame, mix: MixConfig) -> DataFrame:
    """Add each source's ``target``. The level of words per unit of weight rises until it clamps no further source."""
    weight = F.col("weight")
    cap = F.col("source_size") * float(mix.max_epochs)
    level, clamped_before = 0.0, None
    while True:
        is_clamped = weight * level > cap
        words, clamped, spent, free_weight = sources.agg(
            F.sum("source_size"),
            F.count_if(is_clamped),
            F.sum(F.when(is_clamped, cap).otherwise(0.0)),
            F.sum(F.when(~is_clamped, weight)),
        ).first()
        if clamped == clamped_before or not free_weight:
            return sources.withColumn("target", F.least(weight * level, cap))
        level = max(level, (mix.budget * words - spent) / free_weight)
        clamped_before = clamped


def _assign_copy_counts(sized: DataFrame, targets: DataFrame, seed: int) -> DataFrame:
    """Give every document its source's whole epochs, and one copy more if its middle lies in the fractional one.

    A key's equal ``rows`` lie side by side. If the fractional epoch ends among them, it takes only ``extra`` of them.
    """
    lots = sized.groupBy("pool", F.expr(f"lot DIV {_PARTS} AS section"), "lot").agg(
        F.sum("size").alias("words")
    )
    sections = lots.groupBy("pool", "section").agg(F.sum("words").alias("words"))
    section_start = F.sum("words").over(
        Window.partitionBy("pool").orderBy("section")
    ) - F.col("words")
    sections = sections.select(
        "pool", "section", section_start.alias("section_start")
    ).join(targets, "pool")
    in_section = F.sum("words").over(
        Window.partitionBy("pool", "section").orderBy("lot")
    ) - F.col("words")
    lots = lots.join(sections, ["pool", "section"]).withColumn(
        "lot_start", F.col("section_start") + in_section
    )
    in_lot = Window.partitionBy("pool", "lot").orderBy(
        _random_sort_key(seed)["chance"], "document"
    )
    size, rows = F.col("size"), F.col("rows")
    start = F.col("lot_start") + F.sum(size * rows).over(in_lot) - size * rows
    epochs = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    room = F.col("target") - epochs * F.col("source_size") - start
    fitting = F.when(room <= 0, 0).otherwise(
        F.least(F.ceil(F.try_divide(room, size) - 0.5), rows)
    )
    keys = sized.groupBy("pool", "lot", "document", "size").agg(
        F.count("*").alias("rows")
    )
    drawn = keys.join(lots, ["pool", "lot"]).withColumns(
        {"epochs": epochs, "fitting": fitting}
    )
    shares = "epochs + fitting DIV rows AS copies", "fitting % rows AS extra"
    return drawn.selectExpr(
        "document", "pool.source", "size", "source_size", "target", "rows", *shares
    )
