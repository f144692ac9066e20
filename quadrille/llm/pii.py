"""Detects and redacts personally identifiable information (PII) using only native Spark expressions.

Generators produce overlapping candidate spans (see ``pii_candidates``). Gradient-boosted trees score each from its
format and context, Platt scaling converts the score to a probability, and a threshold per kind selects the spans
to redact. Emails, IPv4 addresses, card numbers that pass the Luhn check and international phone numbers are always
selected. A person's name is a candidate only after a title or an introductory phrase.

The trees are fitted with MLlib and then converted to a single SQL expression, so each document is processed within
its row, with no shuffle and no Python on the executors.
"""

import json
from dataclasses import asdict, dataclass
from typing import Self

import numpy as np
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_max,
    array_position,
    array_prepend,
    col,
    concat,
    decode,
    encode,
    explode,
    explode_outer,
    expr,
    get,
    greatest,
    length,
    lit,
    size,
    sort_array,
    struct,
    substring,
    transform,
    upper,
    when,
    zeroifnull,
)

from quadrille.functions.draws import seeded_hash
from quadrille.llm.frames import let, temp_column_name
from quadrille.llm.logistic import fit_calibration, sigmoid
from quadrille.llm.pii_candidates import PII_KINDS, find_candidates, running_totals
from quadrille.llm.tree_rules import ensemble_sql
from quadrille.sources.storage import HadoopPath, materialize

_CALIBRATION_EVERY = 3
_BYTE_ORDER_MARK = b"\x00\x00\xfe\xff"


@dataclass(frozen=True)
class PiiModel:
    """``log_odds`` is a SQL expression over ``span.features``. ``thresholds`` holds the minimum probability per kind."""

    log_odds: str
    thresholds: dict[str, float]

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a model from JSON. The file contains SQL that will be executed, so load only trusted files."""
        return cls(**json.loads(HadoopPath(spark, path).read_text()))

    def save(self, spark: SparkSession, path: str) -> None:
        HadoopPath(spark, path).write_text(json.dumps(asdict(self)))


def fit_pii_model(
    labelled: DataFrame,
    *,
    trees: int = 15,
    max_depth: int = 6,
    miss_cost: float = 2.0,
    max_candidates: int = 50_000,
    seed: int = 42,
) -> PiiModel:
    """Fit on at most ``max_candidates`` candidates from a table like ``pii_examples.generate_labelled_sentences``.

    A candidate is a positive example if it lies within a labelled span of the same kind. A third of the texts are
    held out to calibrate the scores and choose the thresholds that minimise misclassification cost, where a false
    negative costs ``miss_cost`` times as much as a false positive.
    """
    candidates = labelled.select(
        "text", "spans", explode_outer(find_candidates(col("text"))).alias("span")
    )
    is_positive = expr(
        "exists(spans, s -> s.kind = span.kind AND s.start <= span.start AND span.end <= s.end)"
    )
    examples = candidates.filter("NOT span.is_certain").select(
        "span",
        is_positive.eqNullSafe(True).cast("int").alias("label"),
        seeded_hash(seed, "pii", "text").alias("draw"),
    )
    examples = materialize(examples.orderBy("draw", "span").limit(max_candidates))
    is_held_out = col("draw") % _CALIBRATION_EVERY == 0
    training = examples.filter(~is_held_out).select(
        array_to_vector(col("span.features")).alias("features"), "label"
    )
    if training.isEmpty():
        raise ValueError("the labelled texts hold too few candidates to learn from")
    classifier = GBTClassifier(
        maxIter=trees,
        maxDepth=max_depth,
        stepSize=0.3,
        minInstancesPerNode=5,
        seed=seed,
    )
    gbt_model = classifier.fit(training)
    margin_sql = ensemble_sql(
        gbt_model, [f"span.features[{i}]" for i in range(gbt_model.numFeatures)]
    )

    # Wrap the long expression in a lambda so that Spark interprets it instead of running codegen for so few rows.
    score_sql = f"transform(array(span), span -> {margin_sql}) AS margin"
    held_out = (
        examples.filter(is_held_out)
        .selectExpr("span.kind", score_sql, "label")
        .collect()
    )
    kinds, margins, labels = (
        np.array([row[name] for row in held_out])
        for name in ("kind", "margin", "label")
    )
    calibration = fit_calibration(margins.reshape(-1, 1), labels)
    probabilities = sigmoid(calibration.log_odds(margins.reshape(-1, 1)))
    thresholds = {
        kind: _min_cost_threshold(
            probabilities[kinds == kind], labels[kinds == kind], miss_cost
        )
        for kind in PII_KINDS
    }
    return PiiModel(
        f"{calibration.weights[0]}D * ({margin_sql}) + {calibration.bias}D", thresholds
    )


def find_pii(docs: DataFrame, model: PiiModel, *, text: str = "text") -> DataFrame:
    """Add a ``pii`` column of selected spans with ``kind``, ``start``, ``end``, ``probability`` and ``is_certain``.

    Offsets are zero-based code point indices, with ``end`` exclusive. Spans are sorted by start, then in
    ``PII_KINDS`` order. They may overlap, but a span contained in another is dropped unless ``is_certain`` is true.
    Null or empty text has no spans. No rows are dropped or truncated, and empty input returns no rows. An existing
    ``pii`` column is replaced.
    """
    candidates_col = temp_column_name()
    thresholds_sql = ", ".join(
        f"'{kind}', {threshold}D" for kind, threshold in model.thresholds.items()
    )
    score_sql = f"""transform({candidates_col}, span -> named_struct(
        'kind', span.kind, 'start', span.start, 'end', span.end,
        'probability', if(span.is_certain, 1D, 1 / (1 + exp(-({model.log_odds})))), 'is_certain', span.is_certain))"""
    selected = expr(
        f"filter({score_sql}, span -> span.probability >= map({thresholds_sql})[span.kind])"
    )
    # Passing the spans through explode prevents downstream projections from recomputing them.
    spans = explode(array(_sort_spans(_drop_contained_spans(selected))))
    return (
        docs.withColumn(candidates_col, find_candidates(col(text)))
        .withColumn("pii", spans)
        .drop(candidates_col)
    )


def redact_pii(docs: DataFrame, model: PiiModel, *, text: str = "text") -> DataFrame:
    """Run :func:`find_pii` and replace each span in the text with a placeholder for its kind, such as ``[EMAIL]``.

    Overlapping spans are merged and use the first span's placeholder. Texts without spans, including nulls, are unchanged.
    """
    return find_pii(docs, model, text=text).withColumn(
        text, _redact_spans(col(text), col("pii"))
    )


def _min_cost_threshold(
    probabilities: np.ndarray, labels: np.ndarray, miss_cost: float
) -> float:
    """Return the lowest-cost threshold, breaking ties by distance to the optimum under perfect calibration."""
    theoretical_optimum = 1 / (1 + miss_cost)

    def cost(threshold: float) -> tuple[float, float]:
        return np.where(
            probabilities >= threshold, 1 - labels, miss_cost * labels
        ).sum(), abs(threshold - theoretical_optimum)

    return min([theoretical_optimum, *(step / 20 for step in range(2, 19))], key=cost)


def _drop_contained_spans(spans: Column) -> Column:
    """Drop spans contained in another span, unless ``is_certain`` is true.

    After sorting by start, longest first, a span is contained if any earlier span ends at or after its end.
    """

    def prune(sorted_spans: Column) -> Column:
        def filter_spans(running_max_ends: Column) -> Column:
            return F.filter(
                sorted_spans,
                lambda s, i: s.is_certain
                | (s.end > zeroifnull(get(running_max_ends, i - 1))),
            )

        return let(
            let(sorted_spans["end"], lambda ends: running_totals(ends, greatest)),
            filter_spans,
        )

    keyed = transform(
        spans,
        lambda s: struct(
            s.start, -s.end, ~s.is_certain, -s.probability, s.alias("span")
        ),
    )
    return let(sort_array(keyed)["span"], prune)


def _sort_spans(spans: Column) -> Column:
    kinds = lit(list(PII_KINDS))
    keyed = transform(
        spans, lambda s: struct(s.start, array_position(kinds, s.kind), s.alias("span"))
    )
    return sort_array(keyed)["span"]


def _redact_spans(text: Column, spans: Column) -> Column:
    """Replace spans with placeholders. The text is sliced as UTF-32 to allow constant-time code point lookups."""

    def redact(utf32_bytes: Column, gap_starts: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            byte_slice = substring(utf32_bytes, 4 * start + 1, 4 * (end - start))
            return decode(concat(lit(_BYTE_ORDER_MARK), byte_slice), "UTF-32")

        # Starts and ends are sorted independently: span i begins a new redaction if i spans have ended by its start.
        def build_segment(span: Column, i: Column) -> Column:
            segment = concat(
                slice_text(gap_starts[i], span.start),
                lit("["),
                upper(span.kind),
                lit("]"),
            )
            return when(span.start >= gap_starts[i], segment)

        return concat(
            array_join(transform(spans, build_segment), ""),
            slice_text(array_max(gap_starts), length(text)),
        )

    ends = sort_array(array_prepend(spans["end"], 0))
    redacted = let(
        encode(text, "UTF-32"),
        lambda utf32_bytes: let(
            ends, lambda gap_starts: redact(utf32_bytes, gap_starts)
        ),
    )
    return when(size(spans) > 0, redacted).otherwise(text)
