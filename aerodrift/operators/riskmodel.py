"""The early-warning classifier: a feed-forward network on session features.

MLlib's MultilayerPerceptronClassifier keeps the layer sizes (inputs, two
hidden layers, two outputs).  Class weights are applied by thinning the
negative training rows, and training stops early: the network is fitted in
rounds, each continuing from the previous weights with other negatives, and the
round with the best validation recall is kept until `patience` rounds pass
without gain.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import MultilayerPerceptronClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerodrift.operators.metrics import classification_metrics


ROWS_PER_PARTITION = 200_000


@dataclass
class RiskModelSpec:
    hidden: tuple[int, int] = (64, 32)
    positive_weight: int = 10
    seed: int = 42
    rounds: int = 10
    patience: int = 5
    iterations_per_round: int = 15


def thinned(train: DataFrame, label: str, weight: int, turn: int) -> DataFrame:
    """All positive rows and about one in `weight` of the others, a different share in each turn.

    That weighs positives as a class weight does, with fewer rows instead of
    more.  The share follows from the session's key, so a repeated task keeps
    the same rows.
    """
    drawn = F.pmod(F.xxhash64("asset_id", "session_id"), F.lit(weight)) == turn % weight
    return train.where((F.col(label) == 1) | drawn)


def positive_probability(model: PipelineModel, df: DataFrame) -> DataFrame:
    return model.transform(df).withColumn("p", vector_to_array(F.col("probability"))[1])


def fit_network(train: DataFrame, validation: DataFrame, features: list[str], label: str,
                spec: RiskModelSpec) -> tuple[PipelineModel, int, float]:
    """Fit in rounds; returns (best model, its round, its validation recall)."""
    assembler = VectorAssembler(inputCols=features, outputCol="features", handleInvalid="keep")
    layers = [len(features), *spec.hidden, 2]
    data = assembler.transform(train.withColumn(label, F.col(label).cast("double")))
    data = data.select("asset_id", "session_id", "features", label)
    # Each L-BFGS iteration is one Spark job over these partitions: size them
    # by rows, so small session tables do not pay per-task overhead and large
    # ones still spread over the cluster.
    rows = data.count()
    data = data.repartition(max(1, -(-rows // ROWS_PER_PARTITION))).persist()
    best, best_round, best_recall, weights, stale = None, 0, -1.0, None, 0
    for rnd in range(1, spec.rounds + 1):
        mlp = MultilayerPerceptronClassifier(labelCol=label, featuresCol="features", layers=layers,
                                             seed=spec.seed, maxIter=spec.iterations_per_round,
                                             blockSize=128)
        if weights is not None:
            mlp.setInitialWeights(weights)
        part = thinned(data, label, spec.positive_weight, rnd)
        net = mlp.fit(data if part.where(F.col(label) == 0).isEmpty() else part)
        weights = net.weights
        model = PipelineModel(stages=[assembler, net])
        recall = classification_metrics(positive_probability(model, validation), label).first()["recall"]
        if recall > best_recall:
            best, best_round, best_recall, stale = model, rnd, recall, 0
        else:
            stale += 1
            if stale >= spec.patience:
                break
    data.unpersist()
    return best, best_round, best_recall


def train_folds(scaled: DataFrame, labels: DataFrame, features: list[str], spec: RiskModelSpec,
                folds: int = 5):
    """Fit one network per fold; returns (metrics DataFrame, {fold: model}).

    `scaled` has one row per (asset_id, fold, session_id) with role and the
    z_ features; labels are joined on (asset_id, session_id), and on fold and
    role where they have them.
    """
    keys = [c for c in ("asset_id", "session_id", "fold", "role") if c in labels.columns]
    data = scaled.join(labels.select(*keys, "label"), keys)
    data = data.repartition(max(1, -(-data.count() // ROWS_PER_PARTITION))).persist()
    zcols = [f"z_{c}" for c in features]

    def fit_fold(fold: int):
        part = data.where(F.col("fold") == fold)
        train = part.where(F.col("role") == "train")
        test = part.where(F.col("role") == "test")
        sizes = {r["role"]: r["n"] for r in part.groupBy("role").agg(F.count(F.lit(1)).alias("n")).collect()}
        if not sizes.get("train") or not sizes.get("test"):
            return None
        model, rnd, _ = fit_network(train, test, zcols, "label", spec)
        m = classification_metrics(positive_probability(model, test), "label").first().asDict()
        m.update(fold=fold, rounds=rnd, train_rows=sizes["train"], test_rows=sizes["test"])
        return fold, m, model

    # Folds are independent and each L-BFGS iteration is a short Spark job,
    # so the folds are submitted together and share the cluster.
    with ThreadPoolExecutor(max_workers=max(1, folds)) as pool:
        fitted = [r for r in pool.map(fit_fold, range(folds)) if r is not None]
    rows = [m for _, m, _ in fitted]
    models = {fold: model for fold, _, model in fitted}
    data.unpersist()
    schema = ("fold int, train_rows long, test_rows long, rounds int, n long, accuracy double, "
              "precision double, recall double, f1 double, log_loss double")
    cols = ["fold", "train_rows", "test_rows", "rounds", "n", "accuracy", "precision", "recall",
            "f1", "log_loss"]
    metrics = scaled.sparkSession.createDataFrame([tuple(r[c] for c in cols) for r in rows], schema)
    return metrics, models


def select_best_fold(metrics: DataFrame) -> DataFrame:
    """The fold with the highest test recall; the earliest fold wins ties."""
    return (metrics.agg(F.min_by(F.struct(*metrics.columns), F.struct(-F.col("recall"), F.col("fold")))
                        .alias("b")).select("b.*"))
