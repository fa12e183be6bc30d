"""Weighted source mixing by sampling on a seeded hash, without sorting the corpus.

Each source is repeated in full as many times as fit in its token target. The remainder is filled with the documents
whose hash is below a threshold. A histogram of tokens by source and hash prefix locates the bucket containing that
threshold, and only that bucket is refined with further bits, until it holds one document.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    count_if,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    sequence,
    shiftright,
    shiftrightunsigned,
    when,
    xxhash64,
)

from pricelake.llm.frames import wrap_rows, record, stored_result, unwrap_rows
from pricelake.operators.numbering import number_rows
from pricelake.sources.scratch import materialize, materialize_observing

_DRAW_BITS = 60
_BUCKET_BITS = 12


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    budgets: Sequence[float] = (1.0,),
    max_repeats: int = 3,
    seed: int = 0,
    key: Sequence[str] = ("doc_id",),
    source_col: str = "source",
    size_col: str = "size",
) -> DataFrame:
    """Compute how many times each document is sampled, returning one row per document and budget.

    `size_col` holds a document's token count, and `weights` has the source column and a `weight`. A budget is a
    fraction of all tokens, allocated to sources by weight. Each target is capped at `max_repeats` times its source's
    size; the excess is redistributed to the other sources by weight. Adds `budget`, the source's `source_size` and
    `target`, and the document's `copies`. Each source is within half a document of its target, rounded to whole
    tokens. The samples are nested: a larger budget never gives a document fewer copies.

    A null source counts as its own source, a null size counts as 0, and sources with no weight or no tokens are not
    sampled. Rows with the same key, including null, are counted separately and sampled together. Empty input gives
    empty output. Output columns replace input columns of the same name.
    """
    draws = wrap_rows(
        docs,
        source=record(name=col(source_col)),
        size=coalesce(col(size_col).cast("long"), lit(0)),
        draw=shiftrightunsigned(xxhash64(lit(seed), *key), 64 - _DRAW_BITS),
    )
    weights = weights.groupBy(record(name=col(source_col)).alias("source")).agg(
        F.sum("weight").alias("weight")
    )
    quotas = _compute_quotas(
        draws.drop("row"), weights, sorted(set(budgets)), max_repeats
    )
    return unwrap_rows(
        draws.join(quotas, "source"),
        budget=col("budget"),
        source_size=col("source_size"),
        target=col("target"),
        copies=(col("passes") + (col("draw") < col("threshold")).cast("int")).cast(
            "int"
        ),
    )


def repeat_copies(mix: DataFrame) -> DataFrame:
    """Build the mixed corpus by repeating each `mix_sources` row `copies` times, with a 0-based `copy` index."""
    sampled = mix.filter(col("copies") > 0)
    return sampled.withColumn("copy", explode(sequence(lit(0), col("copies") - 1)))


def cycled_weights(
    docs: DataFrame, cycle: Sequence[float], source_col: str = "source"
) -> DataFrame:
    """Build weights for `mix_sources` by assigning `cycle` round-robin to the sorted sources, nulls last."""
    sources = materialize(docs.select(col(source_col).alias("name")).distinct())
    ranked = number_rows(sources, [asc_nulls_last("name")], "rank", after=-1)
    weight = lit([float(weight) for weight in cycle])[col("rank") % len(cycle)]
    return ranked.select(col("name").alias(source_col), weight.alias("weight"))


@stored_result
def _compute_quotas(
    draws: DataFrame, weights: DataFrame, budgets: Sequence[float], max_repeats: int
) -> DataFrame:
    """Compute the token target, number of full `passes` and remainder `threshold` for each source and budget."""
    draws = materialize(draws)
    source_sizes = draws.groupBy("source").agg(F.sum("size").alias("source_size"))
    weighted = source_sizes.join(weights, "source", "left").withColumn(
        "weight", greatest("weight", lit(0.0))
    )
    sources, metrics = materialize_observing(weighted, tokens=F.sum("source_size"))
    targets = [
        record(
            budget=lit(float(budget)),
            target=_allocate_token_targets(
                sources, budget * (metrics["tokens"] or 0), max_repeats
            ),
        )
        for budget in budgets
    ]
    quotas = sources.select(
        "source", "source_size", inline(array(*targets))
    ).withColumns(
        {
            "passes": expr("floor(target + 0.5) div greatest(source_size, 1)"),
            "rest": expr("floor(target + 0.5) % greatest(source_size, 1)"),
        }
    )
    thresholds = _find_sampling_thresholds(
        draws, quotas.filter("rest > 0").select("source", "budget", "rest")
    )
    return quotas.join(thresholds, ["source", "budget"], "left").fillna(0, "threshold")


def _allocate_token_targets(
    sources: DataFrame, token_budget: float, max_repeats: int
) -> Column:
    """Allocate tokens by weight, redistributing the excess until no source exceeds its cap."""
    cap = (col("source_size") * max_repeats).cast("double")
    allocation, prev_num_capped = lit(0.0), -1
    while True:
        is_capped = allocation > cap
        num_capped, capped_tokens, uncapped_weight = sources.agg(
            count_if(is_capped),
            F.sum(when(is_capped, cap)),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        if num_capped <= prev_num_capped or not uncapped_weight:
            return least(allocation, cap)
        allocation = (
            col("weight") * (token_budget - (capped_tokens or 0)) / uncapped_weight
        )
        prev_num_capped = num_capped


def _find_sampling_thresholds(draws: DataFrame, remainders: DataFrame) -> DataFrame:
    """For each source and budget, find the hash threshold below which the token total is closest to `rest`."""
    quota_key = ["source", "budget"]
    preceding_tokens = F.sum("tokens").over(
        Window.partitionBy(*quota_key).orderBy("bucket")
    ) - col("tokens")
    is_resolved = col("lowest") == col("highest")
    threshold = col("lowest") + (2 * col("rest") >= col("tokens")).cast("int")

    resolved = []
    unresolved = remainders.withColumn("prefix", lit(0).cast("long"))
    for shift in range(_DRAW_BITS - _BUCKET_BITS, -1, -_BUCKET_BITS):
        with_prefix = draws.withColumn(
            "prefix", shiftright("draw", shift + _BUCKET_BITS)
        )
        histogram = (
            with_prefix.join(unresolved, ["source", "prefix"])
            .groupBy(*quota_key, "rest", shiftright("draw", shift).alias("bucket"))
            .agg(
                F.sum("size").alias("tokens"),
                F.min("draw").alias("lowest"),
                F.max("draw").alias("highest"),
            )
        )
        boundary = histogram.withColumn("rest", col("rest") - preceding_tokens).filter(
            "rest >= 0 and rest < tokens"
        )
        boundary, metrics = materialize_observing(
            boundary, unsettled=count_if(~is_resolved)
        )
        resolved.append(
            boundary.filter(is_resolved).select(
                *quota_key, threshold.alias("threshold")
            )
        )
        if not metrics["unsettled"]:
            break
        unresolved = boundary.filter(~is_resolved).select(
            *quota_key, "rest", col("bucket").alias("prefix")
        )
    return reduce(DataFrame.union, resolved)
