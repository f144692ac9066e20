"""Classification, regression and forecast metrics per group.

Inputs must already be validated: each row has a ``label`` of 0 or 1 and a ``score``, or an
``actual`` and a ``predicted`` value, with no nulls.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    expr,
    least,
    lit,
    percentile_approx,
    rint,
)

from quadrille.functions.numeric import ratio_or_zero
from quadrille.operators.ordering import preceding_window, value_block

CONFUSION_COLUMNS = ("tp", "fp", "fn", "tn")
CLASSIFICATION_METRICS = ("accuracy", "precision", "recall", "f1", "auc_roc")


def confusion_counts(predicted: Column) -> list[Column]:
    """Return aggregate expressions for the confusion matrix counts. Null labels are ignored."""
    positive = col("label") == 1
    cells = (
        predicted & positive,
        predicted & ~positive,
        ~predicted & positive,
        ~predicted & ~positive,
    )
    return [
        count_if(cell).alias(name)
        for name, cell in zip(CONFUSION_COLUMNS, cells, strict=True)
    ]


def confusion_rates() -> dict[str, Column]:
    """Derive accuracy, precision, recall and F1 from the confusion counts. A zero denominator yields 0."""
    tp, fp, fn, tn = map(col, CONFUSION_COLUMNS)
    return {
        "accuracy": ratio_or_zero(tp + tn, tp + fp + fn + tn),
        "precision": ratio_or_zero(tp, tp + fp),
        "recall": ratio_or_zero(tp, tp + fn),
        "f1": ratio_or_zero(2 * tp, 2 * tp + fp + fn),
    }


def confusion_metrics(
    df: DataFrame, keys: Sequence[str], predicted: Column
) -> DataFrame:
    """Compute confusion counts, accuracy, precision, recall and F1 per group."""
    return (
        df.groupBy(*keys)
        .agg(*confusion_counts(predicted))
        .withColumns(confusion_rates())
    )


def exact_auc(
    df: DataFrame, keys: Sequence[str], block: Column | None = None
) -> DataFrame:
    """Compute ``positives``, ``negatives`` and the exact ``auc_roc`` per group.

    Ties count as 0.5, and the AUC is null for single-class groups. ``block`` is a
    :func:`value_block` of the score; if omitted, it is computed by scanning ``df``.
    """
    counts = df.groupBy(*keys, "score").agg(*_class_counts())
    return auc_from_counts(
        counts, keys, value_block(df, "score") if block is None else block
    )


def auc_from_counts(counts: DataFrame, keys: Sequence[str], block: Column) -> DataFrame:
    """Compute :func:`exact_auc` from the ``positives`` and ``negatives`` of each distinct ``score``.

    ``block`` must be non-decreasing in the score. Counts are merged within each block, then across each group's blocks.
    A row may also represent a range of scores if it includes the ``wins`` within that range.
    """
    ranges = counts if "wins" in counts.columns else _with_tied_wins(counts)
    blocks = _merge_score_ranges(
        ranges.withColumn("_block", block), [*keys, "_block"], "score"
    )
    return _with_auc(_merge_score_ranges(blocks, keys, "_block"))


def classification_report(
    df: DataFrame, keys: Sequence[str], predicted: Column
) -> DataFrame:
    """Compute :func:`confusion_metrics` and the exact AUC from one aggregation. ``df`` should be cheap to rescan."""
    counts = df.groupBy(*keys, "score").agg(
        *_class_counts(), *confusion_counts(predicted)
    )
    report = auc_from_counts(counts, keys, value_block(df, "score")).withColumns(
        confusion_rates()
    )
    return report.select(*keys, *CONFUSION_COLUMNS, *CLASSIFICATION_METRICS)


def approx_auc(
    df: DataFrame, keys: Sequence[str], max_error: float = 0.005
) -> DataFrame:
    """Approximate :func:`exact_auc` within ``max_error``, shuffling only a sketch per group and class.

    Each class is represented by evenly spaced quantiles of its scores. This shifts its distribution
    by at most half the quantile spacing plus the sketch's rank error, which are set to 0.3 and 0.1
    times ``max_error``. The AUC error is bounded by the sum of the two classes' shifts.
    """
    n_quantiles = int(1 / (0.6 * max_error)) + 1
    levels = expr(
        f"array({', '.join(f'{(i + 0.5) / n_quantiles}D' for i in range(n_quantiles))})"
    )
    sketches = df.groupBy(*keys, "label").agg(
        count("*").alias("size"),
        percentile_approx("score", levels, int(10 / max_error)).alias("quantiles"),
    )
    # A class with fewer scores than quantiles uses each of its scores exactly once.
    weighted_scores = sketches.withColumn(
        "kept", least("size", lit(n_quantiles))
    ).select(
        *keys,
        expr("if(label = 1, size / kept, 0) AS positives"),
        expr("if(label = 1, 0, size / kept) AS negatives"),
        expr(
            f"explode(transform(sequence(1, kept), i -> quantiles[int((i - 0.5D) * {n_quantiles} / kept)])) AS score"
        ),
    )
    counts = weighted_scores.repartition(*keys) if keys else weighted_scores
    counts = counts.groupBy(*keys, "score").agg(*_sums(["positives", "negatives"]))
    estimate = _with_auc(_merge_score_ranges(_with_tied_wins(counts), keys, "score"))
    return estimate.withColumns(
        {name: rint(name).cast("long") for name in ("positives", "negatives")}
    )


def regression_errors() -> list[Column]:
    """Return aggregate expressions for MSE, RMSE, MAE, R squared and MAPE (as a percentage of ``max(actual, 1)``).

    If the actuals are constant, R squared is 1 when every error is zero and 0 otherwise.
    """
    r2 = expr(
        f"if(min(actual) = max(actual), double({_MSE} = 0), 1 - try_divide({_MSE}, var_pop(actual)))"
    )
    mape = expr(f"100 * avg(abs({_ERROR}) / greatest(actual, 1))")
    errors = _errors()
    return [
        errors["mse"],
        errors["rmse"],
        errors["mae"],
        r2.alias("r2"),
        mape.alias("mape"),
    ]


def forecast_errors() -> list[Column]:
    """Return aggregate expressions for MAE, RMSE, MSE and MAPE (as a percentage of ``max(|actual|, 1e-8)``).

    With this denominator, a single zero-demand day can make MAPE extremely large.
    """
    return [
        *_errors().values(),
        expr(f"100 * avg(abs({_ERROR}) / greatest(abs(double(actual)), 1e-8)) AS mape"),
    ]


def pair_count() -> Column:
    return count("*").alias("pair_count")


def macro_average(product_metrics: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute unweighted means of per-product errors so that high-volume products do not dominate."""
    return product_metrics.groupBy(*keys).agg(
        count("*").alias("product_count"),
        avg("mae").alias("avg_mae"),
        avg("rmse").alias("avg_rmse"),
    )


_ERROR = "(double(actual) - predicted)"
_MSE = f"avg({_ERROR} * {_ERROR})"


def _errors() -> dict[str, Column]:
    formulas = {"mae": f"avg(abs({_ERROR}))", "rmse": f"sqrt({_MSE})", "mse": _MSE}
    return {name: expr(f"{formula} AS {name}") for name, formula in formulas.items()}


def _class_counts() -> list[Column]:
    return [
        expr("count_if(label = 1) AS positives"),
        expr("count_if(label = 0) AS negatives"),
    ]


def _sums(names: Sequence[str]) -> list[Column]:
    return [expr(f"coalesce(sum({name}), 0) AS {name}") for name in names]


def _with_tied_wins(counts: DataFrame) -> DataFrame:
    """Initialize ``wins`` (the Mann-Whitney U statistic), counting each tied positive-negative pair as 0.5."""
    return counts.withColumn("wins", expr("0.5D * positives * negatives"))


def _merge_score_ranges(
    ranges: DataFrame, keys: Sequence[str], order_by: str
) -> DataFrame:
    """Merge consecutive score ranges, adding a win for each pair of a positive and a negative from a lower range."""
    lower_negatives = coalesce(
        F.sum("negatives").over(preceding_window(keys, order_by)), lit(0.0)
    )
    with_wins = ranges.withColumn(
        "wins", col("wins") + col("positives") * lower_negatives
    )
    return with_wins.groupBy(*keys).agg(
        *_sums([name for name in ranges.columns if name not in (*keys, order_by)])
    )


def _with_auc(totals: DataFrame) -> DataFrame:
    auc = expr(
        "if(positives > 0 AND negatives > 0, least(wins / positives / negatives, 1), NULL)"
    )
    return totals.withColumn("auc_roc", auc).drop("wins")
