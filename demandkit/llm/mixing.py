"""Mix sources to target weights: full epochs first, then a weighted sample for the remainder.

Sampling follows Efraimidis and Spirakis (2006). Each document gets an exponential random key
divided by its quality weight, and a source's documents are selected in key order until their
cumulative size reaches the budget. This reduces to one cutoff key per source, so the documents
themselves are never shuffled or sorted.
"""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    floor,
    greatest,
    isnull,
    least,
    length,
    lit,
    log,
    nanvl,
    regexp_count,
    sequence,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from demandkit.llm.columns import (
    hash_exponential,
    pack_columns,
    unpack_columns,
    text_or_empty,
    word_count,
)
from demandkit.operators.ordering import scan_in_order
from demandkit.session import prepare_for_skew_join, task_count
from demandkit.sources.folders import Scratch, materialize

MIN_QUALITY, MAX_QUALITY = 1e-9, 1e9

# Takes a DataFrame with one row per source (including null) and adds a `weight` column.
Weighting = Callable[[DataFrame], DataFrame]


def named_weights(
    weights: dict[str | None, float], default_weight: float = 0.0
) -> Weighting:
    """Return a weighting that looks up each source's weight by name."""
    cases = (
        when(col("source").eqNullSafe(name), value) for name, value in weights.items()
    )
    weight = coalesce(*cases, lit(default_weight))
    return lambda sources: sources.withColumn("weight", weight)


def cyclic_weights(weights: Sequence[float]) -> Weighting:
    """Assign `weights` round-robin to the sources, sorted by code point with nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        flagged = sources.withColumn("unnamed", isnull("source"))
        ranked = scan_in_order(flagged, [], ["unnamed", "source"])
        weight_index = ((col("position") - 1) % len(weights)).cast("int")
        return ranked.select(
            *sources.columns, lit(list(weights))[weight_index].alias("weight")
        )

    return assign_weights


def prose_weight(text: Column) -> Column:
    """Return a quality weight in [0, 1] that decreases with the fraction of digits and symbols."""
    n_noise_chars = regexp_count(text, lit(r"[!-@\[-`{-~]"))
    return F.pow(1 - try_divide(n_noise_chars, length(text)), 4)


def mix_sources(
    docs: DataFrame,
    weighting: Weighting,
    total_share: float = 1.0,
    max_epochs: float = 4.0,
    size: Column | None = None,
    quality: Column | None = None,
    seed: int = 0,
    carry: Sequence[str] | None = None,
) -> DataFrame:
    """Compute each document's copy count in a mix of `total_share` times the corpus size.

    The total is allocated to sources by weight. Each target is capped at `max_epochs` times the
    source's size; the excess is redistributed to the other sources by weight, or dropped if all of
    them are capped.

    Returns the columns in `carry` (default: all) plus size (default: word count), source_size,
    target and copies, overwriting existing columns with those names. A source deviates from its
    target by at most half the size of the document at the cutoff. Each text is read once.

    A null source is treated as a regular source. Null text is treated as empty, and a null or
    negative size or weight as 0. Documents with null, NaN or non-positive quality are sampled last.
    Sampling keys are derived from doc_id and text, so results are deterministic. Rows with the same
    doc_id and text tie: they count as one document of their combined size and are sampled together.
    """
    if not (total_share >= 0 and max_epochs > 0):
        raise ValueError(
            "total_share must not be negative, and max_epochs must be positive"
        )
    size = word_count(text_or_empty()) if size is None else size
    quality = lit(1.0) if quality is None else nanvl(quality.cast("double"), lit(0.0))
    quality = least(greatest(quality, lit(MIN_QUALITY)), lit(MAX_QUALITY))
    keyed_docs = pack_columns(
        docs,
        carry,
        # Wrap the source in a struct to make the join key null-safe.
        pool=struct("source"),
        size=greatest(size.cast("long"), lit(0)),
        key=hash_exponential(lit(seed), col("doc_id"), text_or_empty()) / quality,
    )
    keyed_docs = materialize(keyed_docs)
    with Scratch(docs.sparkSession, "mix") as scratch:
        keys = keyed_docs.drop("row")
        source_sizes = keys.groupBy("pool.source").agg(
            F.sum("size").alias("source_size")
        )
        sources = scratch.write(weighting(source_sizes))
        budgets = scratch.write(_compute_budgets(sources, total_share, max_epochs))
        plan = materialize(
            budgets.join(
                _compute_sampling_cutoffs(keys, budgets, scratch), "pool", "left"
            )
        )
    is_sampled = coalesce(col("key") <= col("cutoff"), lit(False))
    copies = col("epochs") + is_sampled.cast("int")
    mixed = keyed_docs.join(plan, "pool").withColumn("copies", copies)
    return unpack_columns(mixed, "size", "source_size", "target", "copies")


def explode_epochs(mixed: DataFrame) -> DataFrame:
    """Explode the output of `mix_sources` to one row per copy, with a zero-based epoch column.

    Overwrites any existing epoch column.
    """
    selected = mixed.filter(col("copies") > 0)
    return selected.withColumn("epoch", explode(sequence(lit(0), col("copies") - 1)))


def _compute_budgets(
    sources: DataFrame, total_share: float, max_epochs: float
) -> DataFrame:
    """Compute each source's target size, number of full epochs, and remainder to sample."""
    size = col("source_size")
    weight = greatest(col("weight").cast("double"), lit(0.0))
    cap = size * float(max_epochs)
    # Water-filling: the target per unit of weight increases whenever more sources hit their cap.
    unit_target = 0.0
    while True:
        is_capped = cap <= unit_target * weight
        remaining_budget = F.sum(size) * float(total_share) - zeroifnull(
            F.sum(when(is_capped, cap))
        )
        next_unit_target = sources.select(
            try_divide(remaining_budget, F.sum(when(~is_capped, weight)))
        ).first()[0]
        if next_unit_target is None or next_unit_target <= unit_target:
            break
        unit_target = next_unit_target
    target = least(cap, unit_target * weight)
    epochs = zeroifnull(floor(try_divide(target, size))).cast("int")
    return sources.select(
        struct("source").alias("pool"),
        "source_size",
        target.alias("target"),
        epochs.alias("epochs"),
        (target - epochs * size).alias("remainder"),
    )


def _compute_sampling_cutoffs(
    keys: DataFrame, budgets: DataFrame, scratch: Scratch
) -> DataFrame:
    """Find each source's largest key whose preceding sizes plus half its own fit the budget.

    Keys are bucketed into narrow bands. The cumulative sum is computed over bands first, and then
    over individual keys only in the band where the budget is exhausted. The density of log(key) is
    below 1 for any weights, so each band is expected to hold at most 1 / `bands_per_unit` of its
    source. Bands are pre-aggregated into blocks, so no task receives all bands of a source either.
    """
    bands_per_unit = 16 * task_count(keys)
    banded = keys.withColumn("band", floor(log("key") * bands_per_unit))
    bands = scratch.write(
        banded.groupBy("pool", "band").agg(F.sum("size").alias("size"))
    )
    bands = bands.withColumn(
        "block", floor(col("band") / math.isqrt(8 * bands_per_unit))
    )
    remaining = col("remainder") - col("before")

    def compute_prefix_sums(df: DataFrame, order_col: str) -> DataFrame:
        totals = df.groupBy("pool", order_col, "remainder").agg(
            F.sum("size").alias("size")
        )
        running_total = F.sum("size").over(
            Window.partitionBy("pool").orderBy(order_col)
        )
        return totals.withColumn("before", running_total - col("size"))

    def find_cutoff_bucket(df: DataFrame, order_col: str) -> DataFrame:
        bucket = compute_prefix_sums(df, order_col).filter(
            (remaining > 0) & (remaining <= col("size"))
        )
        return bucket.select("pool", order_col, remaining.alias("remainder"))

    cutoff_blocks = find_cutoff_bucket(bands.join(budgets, "pool"), "block")
    cutoff_bands = find_cutoff_bucket(
        bands.join(prepare_for_skew_join(cutoff_blocks), ["pool", "block"]), "band"
    )
    band_keys = compute_prefix_sums(
        banded.join(prepare_for_skew_join(cutoff_bands), ["pool", "band"]), "key"
    )
    # If no key in the band is selected, place the cutoff just below the band's smallest key.
    fallback_cutoff = F.min("key") * (1 - 2.0**-52)
    max_selected_key = F.max(when(col("size") / 2 <= remaining, col("key")))
    return band_keys.groupBy("pool").agg(
        coalesce(max_selected_key, fallback_cutoff).alias("cutoff")
    )
