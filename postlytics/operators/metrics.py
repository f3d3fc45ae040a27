"""Classification metrics, all derived from a confusion matrix built in a single aggregation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from postlytics.functions.keywords import CLASSES, class_name


def build_confusion_matrix(
    predictions: DataFrame, *group_cols: str, pred: str = "pred"
) -> DataFrame:
    """Return one row per group with its confusion matrix, indexed as ``matrix[label][pred]``."""
    rows = (
        ", ".join(
            f"count_if(label = {actual} AND {pred} = {predicted})"
            for predicted in CLASSES
        )
        for actual in CLASSES
    )
    matrix = ", ".join(f"array({row})" for row in rows)
    return predictions.groupBy(*group_cols).agg(expr(f"array({matrix}) AS matrix"))


def _array_sum_sql(array_sql: str) -> str:
    return f"aggregate({array_sql}, 0L, (so_far, cell) -> so_far + cell)"


def _safe_divide_sql(numerator: str, denominator: str) -> str:
    return f"coalesce(try_divide({numerator}, {denominator}), 0D)"


def _support_sql(class_idx: int | str) -> str:
    return _array_sum_sql(f"matrix[{class_idx}]")


def _predicted_count_sql(class_idx: int | str) -> str:
    return _array_sum_sql(f"transform(matrix, by_pred -> by_pred[{class_idx}])")


def _f1_sql(class_idx: int | str) -> str:
    true_positives = f"matrix[{class_idx}][{class_idx}]"
    return _safe_divide_sql(
        f"2 * {true_positives}",
        f"{_support_sql(class_idx)} + {_predicted_count_sql(class_idx)}",
    )


def explode_confusion_matrix(matrices: DataFrame) -> DataFrame:
    """Explode each matrix into 16 rows of ``label``, ``pred`` and ``n``, including zero counts."""
    return (
        matrices.selectExpr("*", "posexplode(matrix) AS (label, by_pred)")
        .selectExpr(
            "*",
            "posexplode(by_pred) AS (pred, n)",
            f"{_array_sum_sql('by_pred')} AS label_total",
        )
        .withColumns(
            {"label_name": class_name("label"), "pred_name": class_name("pred")}
        )
        .drop("matrix", "by_pred")
    )


def class_metrics(matrices: DataFrame) -> DataFrame:
    """Explode each matrix into one row per class with TP/FP/FN/TN, precision, recall and F1.

    Metrics with a zero denominator are reported as 0.
    """
    return (
        matrices.selectExpr("*", f"explode(array{CLASSES}) AS class_idx")
        .withColumn("class_name", class_name("class_idx"))
        .selectExpr(
            "*",
            f"{_support_sql('class_idx')} AS support",
            f"{_predicted_count_sql('class_idx')} AS predicted",
            "matrix[class_idx][class_idx] AS tp",
        )
        .selectExpr(
            "*",
            "predicted - tp AS fp",
            "support - tp AS fn",
            f"{_array_sum_sql('flatten(matrix)')} - support - predicted + tp AS tn",
            f"{_safe_divide_sql('tp', 'predicted')} AS precision",
            f"{_safe_divide_sql('tp', 'support')} AS recall",
            f"{_f1_sql('class_idx')} AS f1",
        )
        .drop("matrix")
    )


def with_overall_metrics(matrices: DataFrame) -> DataFrame:
    """Add ``posts``, ``correct``, ``accuracy`` and ``macro_f1`` (mean F1 over all four classes)."""
    diagonal = " + ".join(f"matrix[{label}][{label}]" for label in CLASSES)
    return matrices.selectExpr(
        "*", f"{_array_sum_sql('flatten(matrix)')} AS posts", f"{diagonal} AS correct"
    ).selectExpr(
        "*",
        f"{_safe_divide_sql('correct', 'posts')} AS accuracy",
        f"({' + '.join(map(_f1_sql, CLASSES))}) / {len(CLASSES)} AS macro_f1",
    )
