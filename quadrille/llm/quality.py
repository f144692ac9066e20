"""Document quality scoring with co-training (Blum and Mitchell, 1998).

Two logistic classifiers are trained on different views of a document. The *content* view uses word and
character features. The *metadata* view uses only source and layout features. In each round, each view scores
all unlabelled documents, and its most confident predictions become pseudo-labels for the other view.
Held-out labels are then used to calibrate the views and fit the weights that combine them.
"""

import zlib
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    avg,
    broadcast,
    col,
    lit,
    pmod,
    struct,
    tanh,
    xxhash64,
)

from quadrille.functions.draws import seeded_hash
from quadrille.llm.frames import broadcast_if_small, literal_table, with_struct_fields
from quadrille.llm.logistic import LinearModel, fit_calibration, fit_logistic
from quadrille.models.vectors import map_vectors
from quadrille.sources.storage import materialize

VIEWS = ("content", "metadata")
_WORD_BUCKETS = 96
_CATEGORY_BUCKETS = 32
_CALIBRATION_EVERY = 4
_L2_PENALTY = 0.1
# Byte classes. Non-ASCII bytes count as lowercase letters, and unlisted bytes count as symbols.
_BYTE_CLASSES = (
    bytes([*range(ord("a"), ord("z") + 1), *range(128, 256)]),
    bytes(range(ord("A"), ord("Z") + 1)),
    b"0123456789",
    b" \t",
    b"\r\n",
    b".,;:'\"()-?",
)
_NUM_BYTE_CLASSES = len(_BYTE_CLASSES) + 1
_BYTE_TO_CLASS = bytes(
    sum(
        class_id for class_id, members in enumerate(_BYTE_CLASSES, 1) if byte in members
    )
    for byte in range(256)
)


@dataclass(frozen=True)
class CoTrainingParams:
    """Co-training hyperparameters.

    At most ``max_labelled`` labelled rows and ``rounds * pseudo_labels`` rows per view are held in memory.
    """

    rounds: int = 3
    pseudo_labels: int = 1_000
    confidence: float = 0.9
    max_labelled: int = 10_000
    seed: int = 42


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    params: CoTrainingParams = CoTrainingParams(),
    *,
    label: str = "quality",
    key: str = "doc_id",
    text: str = "text",
    categories: Sequence[str] = ("source", "lang"),
) -> DataFrame:
    """Train on the documents in ``labels`` to predict ``label`` (0 or 1), then score all documents.

    Returns one row per input row: the integer ``key``, the probabilities ``content_score``, ``metadata_score``
    and the combined ``score``, and ``keep`` (``score >= 0.5``). Texts are not truncated, null text is treated as
    empty, and null is a category of its own. Rows with a null key are scored but excluded from training. A key
    with conflicting labels is treated as unlabelled, and training rows are deduplicated by key. If there are no
    valid labels, every score is 0.5. Ties in pseudo-label confidence are broken by ascending key.
    Empty input returns no rows. Other columns are ignored.
    """
    tags = array(
        *(
            pmod(xxhash64(lit(name), name), lit(_CATEGORY_BUCKETS))
            for name in categories
        )
    )
    inputs = docs.select(
        col(key).cast("long"), col(text).cast("binary"), tags.cast("array<int>")
    )
    features_udf = arrow_udf(
        _extract_features, "content array<float>, metadata array<float>"
    )
    features = with_struct_fields(
        inputs.toDF("id", "text", "tags"), features_udf("text", "tags")
    ).select("id", *VIEWS)
    features = materialize(features)

    known_labels = labels.select(
        col(key).cast("long").alias("id"), col(label).cast("double").alias("label")
    )
    known_labels = (
        known_labels.filter("label IN (0, 1)")
        .groupBy("id")
        .agg(avg("label").alias("label"))
        .filter("label IN (0, 1)")
    )
    known_labels = materialize(known_labels.join(features, "id", "left_semi"))
    sample = (
        known_labels.orderBy(seeded_hash(params.seed, "labelled", "id"))
        .limit(params.max_labelled)
        .collect()
    )
    if sample:
        log_odds = _co_train(features, known_labels, sample, params)
    else:
        log_odds = dict.fromkeys([*VIEWS, "combined"], lit(0.0))
    content, metadata, combined = (
        (1 + tanh(value / 2)) / 2 for value in log_odds.values()
    )
    scores = features.select("id", content, metadata, combined, combined >= 0.5)
    return scores.toDF(key, "content_score", "metadata_score", "score", "keep")


def content_features(text: bytes) -> np.ndarray:
    """Compute features from hashed word frequencies, byte class bigram frequencies and repetition metrics."""
    word_hashes = np.fromiter(map(zlib.crc32, text.lower().split()), np.int64)
    byte_classes = np.frombuffer(text.translate(_BYTE_TO_CLASS), np.uint8)
    word_count = max(1, len(word_hashes))
    term_counts = np.unique(word_hashes, return_counts=True)[1]
    line_counts = Counter(text.splitlines())
    repetition = [
        term_counts.max(initial=0) / word_count,
        np.count_nonzero(word_hashes[1:] == word_hashes[:-1]) / word_count,
        1 - np.log1p(len(term_counts)) / np.log1p(word_count),
        sum(len(line) * (count - 1) for line, count in line_counts.items())
        / max(1, len(text)),
    ]
    word_freqs = (
        np.bincount(word_hashes % _WORD_BUCKETS, minlength=_WORD_BUCKETS) / word_count
    )
    bigram_freqs = np.bincount(
        byte_classes[:-1] * _NUM_BYTE_CLASSES + byte_classes[1:],
        minlength=_NUM_BYTE_CLASSES**2,
    ) / max(1, len(text))
    return np.sqrt(
        np.concatenate([word_freqs, bigram_freqs, repetition]), dtype=np.float32
    )


def metadata_features(text: bytes, tags: Sequence[int]) -> np.ndarray:
    """Compute features from hashed categories, document size, mean line and field lengths, and compression ratio."""
    size = len(text) + 1
    line_count = text.count(b"\n") + 1
    field_count = text.count(b" ") + 1
    log_ratios = np.log(
        [
            size / 2000,
            size / line_count / 200,
            size / field_count / 6,
            len(pa.compress(text, "lz4")) / size,
        ]
    )
    return np.concatenate(
        [
            np.bincount(tags, minlength=_CATEGORY_BUCKETS) / 4,
            log_ratios,
            abs(log_ratios),
        ],
        dtype=np.float32,
    )


def _extract_features(texts: pa.Array, tags: pa.Array) -> pa.Array:
    content, metadata = [], []
    for value, doc_tags in zip(texts, tags.to_pylist(), strict=True):
        text = value.as_py() or b""
        content.append(content_features(text))
        metadata.append(metadata_features(text, doc_tags))
    return pa.StructArray.from_arrays(
        [pa.array(view, pa.list_(pa.float32())) for view in (content, metadata)], VIEWS
    )


def _co_train(
    features: DataFrame, known_labels: DataFrame, sample: list, params: CoTrainingParams
) -> dict[str, Column]:
    """Co-train both views and return calibrated per-view and combined log-odds as expressions over ``features``."""
    labelled = _examples(features, sample)
    is_held_out = np.arange(len(sample)) % _CALIBRATION_EVERY == _CALIBRATION_EVERY - 1
    training_data = {
        view: [(labelled[view][~is_held_out], labelled["label"][~is_held_out])]
        for view in VIEWS
    }
    pseudo_labels = {view: [] for view in VIEWS}

    def fit(view: str) -> LinearModel:
        return fit_logistic(
            *map(np.concatenate, zip(*training_data[view])), penalty=_L2_PENALTY
        )

    unlabelled = features.dropna(subset="id").join(
        broadcast_if_small(known_labels), "id", "left_anti"
    )
    models = {view: fit(view) for view in VIEWS}
    for _ in range(params.rounds):
        scored = materialize(
            unlabelled.withColumns(
                {view: map_vectors(models[view].log_odds, view) for view in VIEWS}
            )
        )
        for teacher, student in (VIEWS, VIEWS[::-1]):
            if new_labels := _most_confident(
                scored,
                teacher,
                pseudo_labels[student],
                labelled["label"].mean(),
                params,
            ):
                examples = _examples(features, new_labels)
                training_data[student].append((examples[student], examples["label"]))
                pseudo_labels[student] += new_labels
        models = {view: fit(view) for view in VIEWS}

    held_out_labels = labelled["label"][is_held_out]
    held_out_scores = []
    columns = {}
    for view, model in models.items():
        scores = model.log_odds(labelled[view][is_held_out])[:, None]
        calibration = fit_calibration(scores, held_out_labels)
        held_out_scores.append(calibration.log_odds(scores))
        columns[view] = _weighted_sum(calibration, [map_vectors(model.log_odds, view)])
    return {
        **columns,
        "combined": _weighted_sum(
            fit_calibration(np.column_stack(held_out_scores), held_out_labels),
            columns.values(),
        ),
    }


def _most_confident(
    scored: DataFrame,
    view: str,
    earlier: list,
    positive_share: float,
    params: CoTrainingParams,
) -> list:
    """Return the view's most confident new ``(id, pseudo-label)`` pairs, stratified by the labelled class ratio."""
    existing = literal_table(scored.sparkSession, earlier, "id long, label double")
    candidates = scored.join(broadcast(existing), "id", "left_anti")
    selected = {}
    for label, log_odds, share in (
        (1.0, col(view), positive_share),
        (0.0, -col(view), 1 - positive_share),
    ):
        confident = candidates.filter(
            (1 + tanh(log_odds / 2)) / 2 >= params.confidence
        ).orderBy(log_odds.desc(), "id")
        selected |= {
            row.id: label
            for row in confident.limit(round(share * params.pseudo_labels)).collect()
        }
    return list(selected.items())


def _examples(features: DataFrame, labelled_ids: list) -> dict[str, np.ndarray]:
    """Collect the labels and both feature matrices for a bounded list of ``(id, label)`` pairs, sorted by id."""
    labels = literal_table(features.sparkSession, labelled_ids, "id long, label double")
    matched = (
        features.join(broadcast(labels), "id")
        .groupBy("id", "label")
        .agg(F.min(struct(*VIEWS)).alias("views"))
    )
    table = matched.select("id", "label", "views.*").toArrow().sort_by("id")
    views = {
        view: table[view].combine_chunks().flatten().to_numpy().reshape(len(table), -1)
        for view in VIEWS
    }
    return {"label": table["label"].to_numpy(), **views}


def _weighted_sum(model: LinearModel, inputs: Sequence[Column]) -> Column:
    return (
        sum(
            value * float(weight)
            for value, weight in zip(inputs, model.weights, strict=True)
        )
        + model.bias
    )
