"""Mix sources to target weights with Pareto order sampling (Rosén, 1997), using only DataFrame functions.

Each source's target is split into a number of full copies, which are always included, and a remainder, which is
sampled. Documents are ranked by their random odds divided by their inclusion odds, and the lowest ranks are selected.
Like the targets, the sample size is fixed in advance in words, so a source misses its target by at most half a document.

The result is one cutoff per source, which any task can apply to a document independently. Text is never shuffled, and
only the few ranks near a cutoff are sorted.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from erario.functions.logic import holds
from erario.llm.documents import broadcast_if_small, document_id, text_or_empty
from erario.llm.runtime import store, stores_only_result
from erario.operators.joins import join_on
from erario.operators.ordered import add_window_measures, rank, running_sum

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_NUM_RANK_BINS = 1024
_MAX_INCLUSION_PROBABILITY = 0.999


def log_size(size: Column) -> Column:
    """Return a log-scaled importance that favors full documents over fragments without letting the longest dominate."""
    return F.log(size + 2)


@dataclass(frozen=True)
class MixConfig:
    """Configuration for mixing sources."""

    # Weights by source (unlisted sources get 0), or a sequence cycled over the sources in code point order, nulls last.
    weights: Mapping[str | None, float] | Sequence[float] = (1,)
    # Output word count, as a multiple of the corpus word count.
    total: float = 1.0
    # Maximum copies of a document. Any excess in a source's target is redistributed to the other sources by weight.
    max_copies: int = 2
    # A positive function of document size. Within a source, inclusion probability is proportional to it.
    importance: Callable[[Column], Column] = log_size
    seed: int = 0


def allocate_copies(docs: DataFrame, recipe: MixConfig) -> DataFrame:
    """Return each row's `doc_id`, `source`, `size` in words, its source's `source_size` and `target`, and `copies`.

    Null or blank texts have no words and are never sampled. A null source is treated as a regular source. A document's
    random value depends only on its ID, text and the seed, so reruns are deterministic and duplicate rows are selected
    or dropped together.
    """
    sized = store(docs.select(document_id(), *_sampling_columns(recipe)))
    allocated = _apply_cutoffs(sized, _compute_cutoffs(sized, recipe))
    return allocated.select(
        "doc_id", "source", "size", "source_size", "target", "copies"
    )


def mix_sources(docs: DataFrame, recipe: MixConfig) -> DataFrame:
    """Return the mixed dataset: each row, with all its columns, repeated as many times as `allocate_copies` assigns."""
    cutoffs = _compute_cutoffs(store(docs.select(*_sampling_columns(recipe))), recipe)
    allocated = _apply_cutoffs(
        docs.select(F.struct("*").alias("document"), *_sampling_columns(recipe)),
        cutoffs,
    )
    return allocated.select(
        "document", F.explode(F.array_repeat(F.lit(0), "copies"))
    ).select("document.*")


def _sampling_columns(recipe: MixConfig) -> list[Column]:
    size = F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN)).cast("long")
    hash_bits = F.shiftrightunsigned(
        F.xxhash64(document_id(), text_or_empty(), F.lit(recipe.seed)), 12
    )
    return [
        F.col("source").cast("string").alias("source"),
        size.alias("size"),
        recipe.importance(size).cast("double").alias("importance"),
        ((hash_bits + 0.5) / 2**52).alias("draw"),
    ]


def _compute_source_targets(sized: DataFrame, recipe: MixConfig) -> DataFrame:
    """Return each source's size and target, with the target split into `whole` copies and a `remainder` in words."""
    # Sum as decimals because a floating-point sum depends on row order.
    weighted_size = F.sum(
        (F.col("importance") * F.col("size")).cast("decimal(28,6)")
    ).cast("double")
    sources = store(
        sized.groupBy("source").agg(
            F.sum("size").alias("source_size"), weighted_size.alias("mass")
        )
    )
    sources = store(
        _assign_source_weights(sources, recipe.weights).withColumn(
            "ceiling", F.col("source_size") * recipe.max_copies
        )
    )
    corpus_size, total_weight = (
        value or 0
        for value in sources.agg(F.sum("source_size"), F.sum("weight")).first()
    )
    budget = recipe.total * corpus_size

    # Water-filling: cap sources in the order they saturate, and take the highest resulting words per unit of weight.
    running_sums = {
        "held_words": running_sum("ceiling"),
        "held_weight": running_sum("weight"),
    }
    capped = add_window_measures(
        sources.filter(F.col("weight") > 0),
        [],
        [F.col("ceiling") / F.col("weight")],
        running_sums,
    )
    uncapped_weight = total_weight - F.col("held_weight")
    (words_per_weight,) = (
        capped.filter(uncapped_weight > 1e-12 * total_weight)
        .agg(F.max((budget - F.col("held_words")) / uncapped_weight))
        .first()
    )
    words_per_weight = max(
        words_per_weight or 0, budget / total_weight if total_weight else 0
    )

    target = F.least(
        F.col("ceiling").cast("double"), F.col("weight") * words_per_weight
    )
    full_copies = F.coalesce(F.floor(F.try_divide(target, "source_size")), F.lit(0))
    return sources.withColumns(
        {
            "target": target,
            "whole": full_copies,
            "remainder": target - full_copies * F.col("source_size"),
        }
    )


def _assign_source_weights(
    sources: DataFrame, weights: Mapping[str | None, float] | Sequence[float]
) -> DataFrame:
    if isinstance(weights, Mapping):
        cases = (
            F.when(F.col("source").eqNullSafe(source), float(weight))
            for source, weight in weights.items()
        )
        return sources.withColumn("weight", F.coalesce(*cases, F.lit(0.0)))
    ordered = add_window_measures(
        sources, [], [F.col("source").isNull(), "source"], {"place": rank()}
    )
    weight_idx = ((F.col("place") - 1) % len(weights)).cast("int")
    return ordered.withColumn(
        "weight", F.get(F.lit([float(weight) for weight in weights]), weight_idx)
    )


def _rank_documents(sized: DataFrame, targets: DataFrame) -> DataFrame:
    """Add the Pareto `rank` and a roughly uniform `bin` that increases with it. Both are null if the remainder is 0."""
    inclusion_prob = F.least(
        F.try_divide(F.col("remainder") * F.col("importance"), "mass"),
        F.lit(_MAX_INCLUSION_PROBABILITY),
    )
    pareto_rank = F.try_divide(_odds(F.col("draw")), _odds(inclusion_prob))
    scaled_rank = pareto_rank * _odds(F.try_divide("remainder", "source_size"))
    joined = join_on(sized, broadcast_if_small(targets), ["source"], nulls_match=True)
    return joined.withColumns(
        {
            "rank": pareto_rank,
            "bin": _NUM_RANK_BINS - F.floor(_NUM_RANK_BINS / (1 + scaled_rank)),
        }
    )


@stores_only_result
def _compute_cutoffs(sized: DataFrame, recipe: MixConfig) -> DataFrame:
    """Return the source targets with each source's cutoff bin (`last_bin`) and highest sampled rank in it (`last_rank`)."""
    targets = store(_compute_source_targets(sized, recipe))
    ranked = _rank_documents(sized, targets).filter(
        (F.col("remainder") > 0) & (F.col("size") > 0)
    )
    word_count = F.sum("size").alias("words")
    words_needed = (
        F.col("remainder")
        - F.sum("words").over(Window.partitionBy("source").orderBy("bin"))
        + F.col("words")
    )
    bins = (
        ranked.groupBy("source", "remainder", "bin")
        .agg(word_count)
        .withColumn("wanted", words_needed)
    )
    cutoff_bins = store(
        bins.filter((F.col("wanted") > 0) & (F.col("wanted") <= F.col("words")))
    )

    boundary_docs = join_on(
        ranked,
        cutoff_bins.select("source", "bin", "wanted"),
        ["source", "bin"],
        "inner",
        nulls_match=True,
    )
    ranks = store(
        boundary_docs.groupBy("source", "bin", "wanted", "rank").agg(word_count)
    )
    ranks = add_window_measures(
        ranks, ["source"], ["rank"], {"through": running_sum("words")}
    )
    reduces_error = F.col("through") - F.col("words") / 2 <= F.col("wanted")
    cutoffs = ranks.groupBy("source").agg(
        F.max("bin"), F.max(F.when(reduces_error, F.col("rank")))
    )
    return join_on(
        targets,
        cutoffs.toDF("source", "last_bin", "last_rank"),
        ["source"],
        nulls_match=True,
    )


def _apply_cutoffs(sized: DataFrame, cutoffs: DataFrame) -> DataFrame:
    is_sampled = holds(
        (F.col("bin") < F.col("last_bin")) | (F.col("rank") <= F.col("last_rank"))
    )
    copies = F.when(
        F.col("size") > 0, F.col("whole") + is_sampled.cast("int")
    ).otherwise(0)
    return _rank_documents(sized, cutoffs).withColumn("copies", copies.cast("int"))


def _odds(probability: Column) -> Column:
    return F.try_divide(probability, 1 - probability)
