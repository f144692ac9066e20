"""Mixes sources to target weights by capped water-filling.

A word budget is allocated to sources in proportion to their weights. A source that would exceed
``max_epochs`` is capped, and its excess is redistributed until no source is over the cap. Each source is
then repeated for as many full epochs as fit, and a seeded sample of its documents fills the remainder.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat,
    count_if,
    explode,
    floor,
    isnull,
    least,
    lit,
    regexp_count,
    sequence,
    sha2,
    shiftright,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from quadrille.functions.draws import seeded_hash
from quadrille.llm.frames import (
    is_small,
    literal_table,
    temp_column_name,
    with_struct_fields,
)
from quadrille.operators.ordering import with_sorted_row_number, with_running_aggregate
from quadrille.operators.records import salted_join
from quadrille.sources.storage import materialize

Weights = Mapping[str | None, float] | Sequence[float]

# Each source is sorted by sampling hash in blocks, so that no single task has to sort an entire large source.
_BLOCK_DOCUMENTS = 100_000
_MIN_BLOCK_BITS = 8


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    *,
    budget: float = 1.0,
    max_epochs: float = 2.0,
    seed: int = 42,
    key: str = "doc_id",
    source: str = "source",
    text: str = "text",
) -> DataFrame:
    """Compute each document's repeat count. ``budget`` is the size of the mix as a multiple of the total word count.

    ``weights`` maps sources to weights; unlisted sources get 0. A sequence of weights is instead assigned
    cyclically to the sources in code point order. Null is treated as a source and sorts last.

    Adds or replaces ``size`` (word count), ``source_size``, ``target`` (words allocated to the source),
    ``repeats`` and ``taken`` (word count including repeats). Documents are never split, so a source can miss
    its target by up to half a document. If every source is capped, the mix stays under budget. Null texts
    and texts without words have size 0. Rows with a duplicate key are all counted, but sampled together as
    one document; a row with a null key is sampled by its text. The result is independent of partitioning.
    Long texts are not truncated, and empty input returns no rows.
    """
    values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not values or min(*values, budget, max_epochs) < 0:
        raise ValueError(
            "a mix needs weights, and neither they nor the budget and epochs can be negative"
        )
    word_count = zeroifnull(regexp_count(text, lit(r"[^\x20\x09-\x0D]+"))).cast("long")
    sample_hash = seeded_hash(seed, "mix", key, when(isnull(key), col(text)))
    sizes = materialize(
        docs.select(_source_sort_key(source), sample_hash, word_count).toDF(
            "name", "draw", "size"
        )
    )
    sources = materialize(
        _with_weights(
            sizes.groupBy("name").agg(F.sum("size").alias("source_size")), weights
        )
    )
    quotas = _compute_quotas(
        sizes, materialize(_water_fill(sources, budget, max_epochs))
    )

    join_key = temp_column_name()
    quota_col = temp_column_name()
    quotas = materialize(
        quotas.select(sha2("name", 256), struct(*quotas.drop("name").columns)).toDF(
            join_key, quota_col
        )
    )
    rows = docs.withColumn(join_key, sha2(_source_sort_key(source), 256))
    rows = (
        rows.join(broadcast(quotas), join_key)
        if is_small(quotas)
        else salted_join(rows, quotas, [join_key], spread_by=key)
    )
    allocation = struct(
        word_count.alias("size"),
        rows[quota_col].source_size.alias("source_size"),
        rows[quota_col].target.alias("target"),
        (
            rows[quota_col].epochs
            + zeroifnull((sample_hash <= rows[quota_col].last_draw).cast("long"))
        ).alias("repeats"),
    )
    return (
        with_struct_fields(rows, allocation)
        .withColumn("taken", col("size") * col("repeats"))
        .drop(join_key, quota_col)
    )


def repeat_documents(mixed: DataFrame) -> DataFrame:
    """Explode each row of :func:`mix_sources` into ``repeats`` copies, numbered by a zero-based ``epoch``."""
    return mixed.filter("repeats > 0").withColumn(
        "epoch", explode(sequence(lit(0), col("repeats") - 1))
    )


def _source_sort_key(source: str) -> Column:
    """Encode the source name as a non-null key that sorts the null source last."""
    return coalesce(concat(lit("+"), col(source).cast("string")), lit("-"))


def _with_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    if isinstance(weights, Mapping):
        weight_lookup = literal_table(
            sources.sparkSession, weights.items(), "name string, weight double"
        )
        return sources.join(
            weight_lookup.withColumn("name", _source_sort_key("name")), "name", "left"
        ).fillna({"weight": 0})
    numbered = with_sorted_row_number(sources, [], ["name"], "place", first=0)
    return numbered.withColumn(
        "weight", lit(list(map(float, weights)))[col("place") % len(weights)]
    )


def _water_fill(sources: DataFrame, budget: float, max_epochs: float) -> DataFrame:
    """Compute each source's ``target`` by raising the level (words per unit weight) until no more sources are capped."""
    cap = col("source_size") * float(max_epochs)
    weight = col("weight")
    level, prev_num_capped = 0.0, None
    while True:
        is_capped = (weight > 0) & (weight * level >= cap)
        [[total_words, num_capped, capped_words, uncapped_weight]] = sources.agg(
            F.sum("source_size"),
            count_if(is_capped),
            zeroifnull(F.sum(when(is_capped, col("source_size")))),
            F.sum(when(~is_capped, weight)),
        ).collect()
        if num_capped == prev_num_capped or not uncapped_weight:
            return sources.select(
                "name", "source_size", least(weight * level, cap).alias("target")
            )
        level = max(
            level, (budget * total_words - max_epochs * capped_words) / uncapped_weight
        )
        prev_num_capped = num_capped


def _compute_quotas(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Compute each source's full ``epochs`` and ``last_draw``, the highest sampling hash that gets an extra repeat."""
    targets = targets.withColumn(
        "epochs", zeroifnull(floor(try_divide("target", "source_size")))
    )
    sizes_by_hash = sizes.groupBy("name", "draw").agg(F.sum("size").alias("size"))
    block = shiftright(
        "draw",
        64 - max(_MIN_BLOCK_BITS, (sizes.count() // _BLOCK_DOCUMENTS).bit_length()),
    )
    sizes_by_hash = with_running_aggregate(
        sizes_by_hash,
        ["name"],
        block,
        ["draw"],
        fold=F.sum,
        value=col("size"),
        name="so_far",
    )
    midpoint_within_quota = "so_far - size / 2 < target - epochs * source_size"
    sampled = salted_join(sizes_by_hash, targets, ["name"], spread_by="draw").filter(
        midpoint_within_quota
    )
    return targets.join(
        sampled.groupBy("name").agg(F.max("draw").alias("last_draw")), "name", "left"
    )
