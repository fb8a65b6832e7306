"""Class-balanced, L2-penalized multinomial logistic regression on standardized features.

The objective is ``sum_i w_i * -log p_i + 0.5 * ||W||^2`` with balanced weights
``w_i = n / (K * n_c)`` (they sum to ``n``), unpenalized intercepts and
features z-scored with the training mean and population deviation. MLlib
minimizes ``(1 / sum w) * sum_i w_i * loss_i + regParam / 2 * ||W||^2``, so the
same optimum is reached with ``regParam = 1 / n``, no elastic net and MLlib's
own standardization switched off. Training is MLlib's distributed L-BFGS: each
iteration is one aggregate over the partitions.

Labels are coded by their position in the sorted list of distinct labels
(High 0, Low 1, Medium 2), independent of their frequencies. Only that short
list and the per-feature means and deviations reach the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from heatgrid.schema import LABEL


def distinct_labels(df: DataFrame, label: str = LABEL) -> list[str]:
    """Sorted distinct non-null labels; the classifier keeps a row of coefficients for each."""
    return sorted(r[0] for r in df.where(F.col(label).isNotNull()).select(label).distinct().collect())


def encode_labels(df: DataFrame, label: str = LABEL) -> DataFrame:
    """One row per distinct label with its 0-based position in ascending code-point order."""
    labels = df.where(F.col(label).isNotNull()).select(F.col(label).alias("label")).distinct()
    # The ordering window runs over the distinct labels only.
    rank = F.dense_rank().over(Window.orderBy(F.col("label"))) - 1
    return labels.select("label", rank.cast("int").alias("label_index"))


def label_index_column(labels: list[str], label: str = LABEL):
    """Column expression mapping a label to its code through a literal map."""
    m = F.create_map(*[x for i, lab in enumerate(labels) for x in (F.lit(lab), F.lit(i))])
    return F.element_at(m, F.col(label)).cast("int")


def feature_matrix(table: DataFrame, features: list[str], label: str = LABEL,
                   labels: list[str] | None = None) -> DataFrame:
    """Labelled rows as ``point_id, features array<double>, label, label_index``."""
    lab = table.where(F.col(label).isNotNull())
    labels = labels if labels is not None else distinct_labels(lab, label)
    return lab.select(
        "point_id",
        F.array(*[F.col(c).cast("double") for c in features]).alias("features"),
        F.col(label).alias("label"),
        label_index_column(labels, label).alias("label_index"),
    )


@dataclass
class Standardizer:
    """Training means and population deviations (a constant feature keeps deviation 1)."""

    features: list[str]
    means: list[float]
    stds: list[float]

    def columns(self, prefix: str = "z_"):
        return [
            ((F.col(c).cast("double") - F.lit(m)) / F.lit(s)).alias(prefix + c)
            for c, m, s in zip(self.features, self.means, self.stds)
        ]

    def sql(self, prefix: str = "z_") -> str:
        terms = ", ".join(
            f"(CAST(`{c}` AS DOUBLE) - ({m!r})) / ({s!r}) AS `{prefix}{c}`"
            for c, m, s in zip(self.features, self.means, self.stds)
        )
        return f"SELECT *, {terms} FROM __THIS__"


def fit_standardizer(train: DataFrame, features: list[str]) -> Standardizer:
    aggs = []
    for c in features:
        v = F.col(c).cast("double")
        aggs += [F.avg(v).alias(f"m_{c}"), F.stddev_pop(v).alias(f"s_{c}")]
    row = train.agg(*aggs).first()
    means = [float(row[f"m_{c}"]) for c in features]
    stds = []
    for c in features:
        s = row[f"s_{c}"]
        stds.append(1.0 if s is None or s == 0 else float(s))
    return Standardizer(list(features), means, stds)


def standardize_features(table: DataFrame, features: list[str],
                         train: DataFrame | None = None) -> DataFrame:
    """``point_id, z``: each feature z-scored with the statistics of ``train`` (default: all rows)."""
    st = fit_standardizer(train if train is not None else table, features)
    return table.select("point_id", F.array(*st.columns()).alias("z"))


def balanced_weights(df: DataFrame, label: str = LABEL) -> DataFrame:
    """Per labelled row: ``weight = n / (K * n_c)``, so every class carries weight n/K."""
    lab = df.where(F.col(label).isNotNull())
    counts = lab.groupBy(label).agg(F.count(F.lit(1)).alias("n_c"))
    # Windows over the aggregated counts: one row per class.
    whole = Window.partitionBy()
    counts = counts.withColumn("n", F.sum("n_c").over(whole)).withColumn("k", F.count(F.lit(1)).over(whole))
    weights = counts.select(label, (F.col("n") / (F.col("k") * F.col("n_c"))).alias("weight"))
    return lab.join(weights, label)


@dataclass
class HeatModel:
    """A fitted pipeline (standardize, assemble, classify) with its labels and statistics."""

    pipeline: PipelineModel
    labels: list[str]
    standardizer: Standardizer
    n_train: int

    @property
    def classifier(self):
        return self.pipeline.stages[-1]

    def coefficients(self, spark) -> DataFrame:
        """One row per (class, term): coefficient, and the feature's mean and deviation."""
        lr = self.classifier
        W = lr.coefficientMatrix.toArray()
        b = list(lr.interceptVector.toArray())
        shift = sum(b) / len(b)
        st = self.standardizer
        rows = []
        for k, cls in enumerate(self.labels):
            for j, f in enumerate(st.features):
                rows.append((cls, f, float(W[k][j]), st.means[j], st.stds[j]))
            rows.append((cls, "intercept", float(b[k] - shift), None, None))
        return spark.createDataFrame(
            rows, "class string, term string, coefficient double, mean double, std double"
        )

    def predict(self, df: DataFrame, keep: list[str] | None = None) -> DataFrame:
        """Class probabilities (``p_<label>``), ``pred_index`` and ``pred_class`` for every row."""
        keep = keep if keep is not None else df.columns
        scored = self.pipeline.transform(df)
        probs = vector_to_array(F.col("probability"))
        labels_arr = F.array(*[F.lit(x) for x in self.labels])
        out = scored.select(
            *[F.col(c) for c in keep],
            *[probs[i].alias(f"p_{lab.lower()}") for i, lab in enumerate(self.labels)],
            F.col("prediction").cast("int").alias("pred_index"),
        )
        return out.withColumn("pred_class", F.element_at(labels_arr, F.col("pred_index") + 1))

    def save(self, path: str) -> None:
        self.pipeline.write().overwrite().save(path)


def fit_classifier(train: DataFrame, features: list[str], label: str = LABEL,
                   labels: list[str] | None = None, max_iter: int = 5000, tol: float = 1e-9,
                   C: float = 1.0, rows_per_partition: int = 200_000) -> HeatModel:
    """Fit the balanced, L2-penalized multinomial model on ``train``.

    ``train`` needs the feature columns and ``label``; rows with a null label
    are left out. Fewer than two classes is an error.
    """
    lab = train.where(F.col(label).isNotNull())
    labels = labels if labels is not None else distinct_labels(lab, label)
    if len(labels) < 2:
        raise ValueError(f"Need at least two classes to fit a classifier, found {labels}.")
    weighted = balanced_weights(lab, label).withColumn("label_index", label_index_column(labels, label).cast("double"))
    n_train = weighted.count()
    # Every L-BFGS iteration is one pass over the training rows; keep about
    # rows_per_partition rows per task so small training sets do not pay for
    # many near-empty tasks per iteration, while large ones stay spread out.
    weighted = weighted.coalesce(max(1, -(-n_train // rows_per_partition)))
    st = fit_standardizer(weighted, features)
    zcols = ["z_" + c for c in features]
    pipe = Pipeline(
        stages=[
            SQLTransformer(statement=st.sql()),
            VectorAssembler(inputCols=zcols, outputCol="z_features"),
            LogisticRegression(
                featuresCol="z_features",
                labelCol="label_index",
                weightCol="weight",
                family="multinomial",
                regParam=1.0 / (C * n_train),
                elasticNetParam=0.0,
                standardization=False,
                fitIntercept=True,
                maxIter=max_iter,
                tol=tol,
            ),
        ]
    )
    model = pipe.fit(weighted)
    return HeatModel(model, labels, st, n_train)


def feature_importance(coefficients: DataFrame) -> DataFrame:
    """Per (class, feature) of a fitted model: the feature's kind and radius and its weight.

    Features are z-scored before fitting, so a coefficient's magnitude is the
    change in the class's log-odds per standard deviation of the feature and
    magnitudes compare across features. Columns: class, feature, kind (the
    name without its radius suffix), radius_m, coefficient, importance (its
    absolute value), share (of the class's total importance) and rank within
    the class (1 = largest). Intercepts are left out.
    """
    terms = coefficients.where(F.col("term") != "intercept")
    pattern = r"^(.*)_(\d+)m$"
    radius = F.regexp_extract("term", pattern, 2)
    by_class = Window.partitionBy("class")
    imp = F.abs(F.col("coefficient"))
    return terms.select(
        "class",
        F.col("term").alias("feature"),
        F.when(radius != "", F.regexp_extract("term", pattern, 1)).otherwise(F.col("term")).alias("kind"),
        F.when(radius != "", radius.cast("int")).alias("radius_m"),
        "coefficient",
        imp.alias("importance"),
    ).select(
        "*",
        (F.col("importance") / F.sum("importance").over(by_class)).alias("share"),
        F.row_number().over(by_class.orderBy(F.col("importance").desc(), F.col("feature"))).alias("rank"),
    )
