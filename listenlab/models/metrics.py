"""Classification metrics, computed overall or per group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    coalesce,
    col,
    count,
    explode,
    lit,
    posexplode,
    try_divide,
    when,
)

from listenlab.functions.literals import create_literal_df
from listenlab.validation import require_columns


def _safe_divide(numerator: Column, denominator: Column) -> Column:
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def confusion_counts(
    df: DataFrame,
    label_col: str = "popularity",
    by: Sequence[str] = (),
    classes: Sequence = (),
) -> DataFrame:
    """Count the scored ``tracks`` per group, ``truth`` and ``prediction``.

    ``classes`` lists the classes whose confusion matrix cells are included even with a zero count.
    It cannot be combined with ``by``.
    """
    require_columns(df, [label_col, "prediction", *by])
    if by and classes:
        raise ValueError(
            "classes cannot be fixed per group; each group has those that occur in it"
        )
    scored_df = df.filter(col("prediction").isNotNull())
    cells_df = scored_df.select(
        *by, col(label_col).alias("truth"), "prediction", lit(1).alias("tracks")
    )
    if classes:
        class_col = explode(lit(list(classes)))
        zeros_df = create_literal_df(df.sparkSession, [[0]]).toDF("tracks")
        zeros_df = zeros_df.withColumn("truth", class_col).withColumn(
            "prediction", class_col
        )
        cells_df = cells_df.unionByName(zeros_df)
    return cells_df.groupBy(*by, "truth", "prediction").agg(
        F.sum("tracks").alias("tracks")
    )


def classification_report(confusion_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute precision, recall, F1 and accuracy per group from ``confusion_counts`` output.

    ``scope`` is a class label, ``macro`` for the unweighted mean over classes or ``weighted`` for
    the support-weighted mean. Division by zero yields 0.
    """
    tracks = col("tracks")
    class_col = col("class")
    is_actual = col("truth") == class_col
    is_predicted = col("prediction") == class_col

    def sum_tracks_if(condition: Column) -> Column:
        return F.sum(when(condition, tracks).otherwise(0))

    per_class_df = (
        confusion_df.withColumn(
            "class", explode(array_distinct(array("truth", "prediction")))
        )
        .groupBy(*by, "class")
        .agg(
            sum_tracks_if(is_actual).alias("support"),
            sum_tracks_if(is_predicted).alias("predicted"),
            sum_tracks_if(is_actual & is_predicted).alias("correct"),
        )
    )

    support = col("support")
    predicted = col("predicted")
    correct = col("correct")
    # Each window partition holds only one row per class.
    window = Window.partitionBy(*by)
    accuracy = _safe_divide(F.sum(correct).over(window), F.sum(support).over(window))

    # Explode each class into three scopes, so one weighted mean computes every report row.
    scopes = array(class_col.cast("string"), lit("macro"), lit("weighted"))
    weight = when(col("kind") == 2, support).otherwise(1)

    def weighted_mean(metric: Column) -> Column:
        return _safe_divide(F.sum(weight * metric), F.sum(weight))

    return (
        per_class_df.withColumn("accuracy", accuracy)
        .select("*", posexplode(scopes).alias("kind", "scope"))
        .groupBy(*by, "kind", "scope")
        .agg(
            *(F.sum(name).alias(name) for name in ("support", "predicted", "correct")),
            weighted_mean(_safe_divide(correct, predicted)).alias("precision"),
            weighted_mean(_safe_divide(correct, support)).alias("recall"),
            weighted_mean(_safe_divide(2 * correct, support + predicted)).alias("f1"),
            F.max("accuracy").alias("accuracy"),
        )
        .drop("kind")
    )


def accuracy_by(
    df: DataFrame, group_col: str, label_col: str = "popularity"
) -> DataFrame:
    """Return the scored row count and ``accuracy`` per group, plus a total under a null key."""
    is_correct = (col(label_col) == col("prediction")).cast("int")
    return df.rollup(group_col).agg(
        count(is_correct).alias("tracks"), avg(is_correct).alias("accuracy")
    )
