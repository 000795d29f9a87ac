"""Mix sources to target weights using Pareto order sampling.

A source whose target is 2.4 times its size contributes two guaranteed copies of every document,
plus a sample of 0.4 times its size. Sampling follows Rosén, "On Sampling with Probability
Proportional to Size" (1997): documents are ranked by the odds of a uniform random number divided
by the odds of their inclusion probability, then selected in order up to a fixed sample size.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    count,
    explode,
    expr,
    floor,
    get,
    greatest,
    inline,
    least,
    lit,
    sequence,
    struct,
    try_divide,
    when,
    xxhash64,
)

from deskgauge.llm.batches import document_id, map_column, sanitize_text
from deskgauge.llm.training import uniform
from deskgauge.operators.joins import lookup
from deskgauge.operators.ranking import add_row_numbers, add_cumulative_weight
from deskgauge.operators.reshape import repeat_rows
from deskgauge.scratch import stage

# Word count at which the default preference is 0.5. Longer documents score higher.
TYPICAL_WORDS = 200

_DOCUMENT_KEY = ["doc_id", "source", "text_hash"]


def build_document_inventory(
    documents: DataFrame, size: Column | None = None, preference: Column | None = None
) -> DataFrame:
    """Return the ``size``, ``preference`` and row count (``rows``) of each distinct document.

    ``size`` defaults to the word count, and null is treated as 0. With a size of 1, targets and
    samples are measured in documents. ``preference`` ranges from 0 to 1 and increases a document's
    inclusion probability; by default it favours full documents over fragments. Text is dropped.
    """
    word_count = map_column(
        sanitize_text().cast("binary"),
        lambda texts: [len(text.split()) for text in texts.to_pylist()],
        "long",
    )
    sized = documents.select(
        *_document_key_columns(),
        greatest((word_count if size is None else size).cast("long"), lit(0)).alias(
            "size"
        ),
        lit(preference).cast("double").alias("preference"),
    )
    default_preference = col("size") / (col("size") + TYPICAL_WORDS)
    clamped_preference = greatest(
        least(coalesce("preference", default_preference), lit(1)), lit(0)
    )
    inventory = sized.groupBy(*_DOCUMENT_KEY).agg(
        F.max("size").alias("size"),
        # Decimal sums are order-independent, which keeps reruns deterministic.
        F.max(clamped_preference).cast("decimal(7, 6)").alias("preference"),
        count("*").alias("rows"),
    )
    return stage(inventory, "mix-inventory")


def assign_round_robin_weights(
    inventory: DataFrame, weights: Sequence[float]
) -> DataFrame:
    """Assign ``weights`` round-robin to the sources, sorted by code point with nulls last."""
    sources = add_row_numbers(
        inventory.select("source").distinct(), "place", [asc_nulls_last("source")]
    )
    weight_index = ((col("place") - 1) % len(weights)).cast("int")
    return sources.select(
        "source", get(lit(list(weights)), weight_index).alias("weight")
    )


def compute_source_targets(
    inventory: DataFrame, weights: DataFrame, budget: float, max_copies: float
) -> DataFrame:
    """Allocate ``budget`` times the total inventory size across sources by ``weight``.

    Each ``target`` is capped at ``max_copies`` times its ``source_size``, and the excess is
    redistributed by weight. Sources with no positive weight or no words get a target of 0.
    """
    weights = weights.groupBy("source").agg(
        F.max("weight").cast("double").alias("weight")
    )
    size = col("size") * col("rows")
    totals = inventory.groupBy("source").agg(
        F.sum(size).alias("source_size"),
        try_divide(F.sum(size * col("preference")).cast("double"), F.sum(size)).alias(
            "usual"
        ),
    )
    sources = stage(lookup(totals, weights, ["source"], "left"), "mix-sources")

    # Water-filling: sources reach their caps in this order. Assuming only the preceding sources are
    # capped gives a lower bound on size per unit weight, exact for the first uncapped source.
    capacity = col("source_size") * float(max_copies)
    weight = col("weight")
    order = [capacity / weight, col("source")]
    cumulative = add_cumulative_weight(sources.filter(weight > 0), [], order, capacity)
    cumulative = cumulative.withColumnRenamed("weight_before", "filled").drop(
        "group_weight"
    )
    remaining_budget = budget * (
        sources.agg(F.sum("source_size")).first()[0] or 0
    ) - col("filled")
    max_ratio = F.max(
        try_divide(remaining_budget, col("group_weight") - col("weight_before"))
    )
    size_per_weight = (
        add_cumulative_weight(cumulative, [], order, weight).agg(max_ratio).first()[0]
        or 0.0
    )
    target = when(weight > 0, least(capacity, weight * size_per_weight)).otherwise(0.0)
    return sources.select("source", "source_size", "usual", target.alias("target"))


def draw(inventory: DataFrame, targets: DataFrame, seed: int = 0) -> DataFrame:
    """Build a sampling plan with the copy counts for each document in the inventory.

    Each of a document's ``rows`` gets ``certain`` copies, and ``sampled`` of them get one more,
    with probability ``inclusion``. Each source is within half a document of its target. The result
    depends only on the documents and ``seed``. Ties are broken by id and text hash.
    """
    rate = coalesce(try_divide("target", "source_size"), lit(0.0))
    fraction = rate - floor(rate)
    # The probability stays within [0, 1], and its size-weighted mean equals the fraction.
    inclusion_prob = fraction + least(fraction, 1 - fraction) * (
        col("preference") - col("usual")
    )
    ranked = lookup(inventory, targets, ["source"]).withColumns(
        {
            "certain": floor(rate),
            "inclusion": inclusion_prob,
            "rank": try_divide(
                _odds(uniform(lit(seed), *_DOCUMENT_KEY)), _odds(inclusion_prob)
            ),
        }
    )
    order = [asc_nulls_last("rank"), col("doc_id"), col("text_hash")]
    cumulative = add_cumulative_weight(
        ranked, ["source"], order, col("size") * col("rows")
    )

    sample_size = col("target") - col("certain") * col("source_size")
    rows_needed = F.round(try_divide(sample_size - col("weight_before"), "size")).cast(
        "long"
    )
    return cumulative.select(
        *_DOCUMENT_KEY,
        *("size", "rows", "source_size", "target", "certain", "inclusion"),
        least(greatest(rows_needed, lit(0)), "rows").alias("sampled"),
    )


def allocate_copies_to_rows(sampling_plan: DataFrame) -> DataFrame:
    """Expand a sampling plan to one row per input row, with its number of ``copies`` in the mix."""
    allocations = array(
        struct((col("certain") + 1).alias("copies"), col("sampled").alias("times")),
        struct(col("certain").alias("copies"), expr("rows - sampled").alias("times")),
    )
    output_columns = ["doc_id", "source", "size", "source_size", "target", "inclusion"]
    return repeat_rows(
        sampling_plan.select(*output_columns, inline(allocations)).filter("times > 0"),
        "times",
    )


def take(documents: DataFrame, sampling_plan: DataFrame) -> DataFrame:
    """Replicate each document according to the sampling plan, preserving all columns."""
    decisions = stage(
        sampling_plan.select(*_DOCUMENT_KEY, "rows", "certain", "sampled"),
        "mix-decisions",
    )
    keyed = documents.select(struct("*").alias("document"), *_document_key_columns())
    copy_count = col("certain") + (col("sampled") == col("rows")).cast("long")
    with_counts = lookup(keyed, decisions, _DOCUMENT_KEY).select(
        "document", copy_count.alias("times")
    )

    # A source's sample may include only some of a document's duplicate rows.
    partially_sampled = decisions.filter("sampled > 0 and sampled < rows")
    if not partially_sampled.isEmpty():
        extra_rows = lookup(keyed, partially_sampled, _DOCUMENT_KEY).dropDuplicates(
            _DOCUMENT_KEY
        )
        with_counts = with_counts.union(extra_rows.select("document", "sampled"))
    copy_index = explode(sequence(lit(1), "times"))
    return (
        with_counts.filter("times > 0")
        .select("document", copy_index)
        .select("document.*")
    )


def mix_sources(
    documents: DataFrame,
    weights: DataFrame,
    budget: float = 1.0,
    max_copies: float = 2,
    seed: int = 0,
) -> DataFrame:
    """Upsample or downsample documents so each ``source`` has its target share of words.

    ``weights`` has ``source`` and ``weight`` columns; null is treated as its own source. Duplicate
    rows are sampled individually. Texts with no words get only their source's guaranteed copies.
    """
    inventory = build_document_inventory(documents)
    return take(
        documents,
        draw(
            inventory,
            compute_source_targets(inventory, weights, budget, max_copies),
            seed,
        ),
    )


def _document_key_columns() -> list[Column]:
    return [document_id(), col("source"), xxhash64("text").alias("text_hash")]


def _odds(probability: Column) -> Column:
    return try_divide(probability, 1 - probability)
