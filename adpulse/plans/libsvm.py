"""LIBSVM lines: parse labels and sparse features, and train small boosted trees.

Lines are parsed with SQL string functions in the JVM; a malformed line makes
the cast fail and stops the job, as a corrupt training file should.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.sources.tables import load

NUM_FEATURES = 126


def parse_libsvm(lines: DataFrame, num_features: int = NUM_FEATURES, keep: tuple[str, ...] = ()) -> DataFrame:
    """``label``, ``size`` and 0-based ascending ``indices`` with their ``values``."""
    tokens = F.split(F.rtrim(F.col("value")), " ", -1)
    pairs = F.transform(
        F.slice(tokens, 2, F.size(tokens) - 1),
        lambda t: F.struct(
            (F.split(t, ":", -1)[0].cast("int") - 1).alias("i"), F.split(t, ":", -1)[1].cast("double").alias("v")
        ),
    )
    staged = lines.select(*keep, tokens[0].cast("double").alias("label"), F.array_sort(pairs).alias("__p"))
    return staged.select(
        *keep,
        "label",
        F.lit(num_features).alias("size"),
        F.transform("__p", lambda p: p["i"]).alias("indices"),
        F.transform("__p", lambda p: p["v"]).alias("values"),
    )


def read_libsvm(spark: SparkSession, base: str) -> DataFrame:
    return parse_libsvm(load(spark, base, "svm_lines"), keep=("source",))


def dense_features(df: DataFrame, size: int = NUM_FEATURES, out: str = "features") -> DataFrame:
    """An ML vector column from ``indices``/``values`` (dense: the width is fixed and small)."""
    by_index = F.map_from_arrays(F.col("indices"), F.col("values"))
    arr = F.transform(F.sequence(F.lit(0), F.lit(size - 1)), lambda i: F.coalesce(F.try_element_at(by_index, i), F.lit(0.0)))
    return df.withColumn(out, array_to_vector(arr))


def boosted_trees(train: DataFrame, max_iter: int = 2, max_depth: int = 2, step: float = 0.1, seed: int = 42):
    return GBTClassifier(
        featuresCol="features", labelCol="label", maxIter=max_iter, maxDepth=max_depth, stepSize=step, seed=seed
    ).fit(train)


def boosted_trees_libsvm(spark: SparkSession, base: str) -> DataFrame:
    """Fit boosted trees on the 'train' lines and score the 'test' lines."""
    parsed = dense_features(read_libsvm(spark, base))
    model = boosted_trees(parsed.where(F.col("source") == "train"))
    out = model.transform(parsed.where(F.col("source") == "test"))
    p1 = vector_to_array("probability")[1]
    return out.select(
        "label", "indices", "values", p1.alias("probability"),
        F.when(p1 > 0.5, 1.0).otherwise(0.0).alias("prediction"),
    )


def area_under_roc(scored: DataFrame, score: str = "probability", label: str = "label") -> float:
    return BinaryClassificationEvaluator(rawPredictionCol=score, labelCol=label, numBins=0).evaluate(scored)


READ_LIBSVM_SQL = """
WITH t AS (SELECT source, string_split(rtrim(value, ' '), ' ') AS tok FROM svm_lines),
p AS (SELECT source, CAST(tok[1] AS DOUBLE) AS label,
             list_sort(list_transform(tok[2:], lambda x: {'i': CAST(split_part(x, ':', 1) AS INTEGER) - 1,
                                                    'v': CAST(split_part(x, ':', 2) AS DOUBLE)})) AS pairs
      FROM t)
SELECT source, label, 126 AS size, list_transform(pairs, lambda x: x.i) AS indices, list_transform(pairs, lambda x: x.v) AS values
FROM p
"""
