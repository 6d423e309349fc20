"""Random-forest models as MLlib pipelines: encode, tune, fit, predict, save.

A fitted model is one ``PipelineModel`` holding every step needed to score a
raw row: category indexers (unseen values get one extra code), the feature
assembler, the forest and, for classification, the label decoding. Codes and
labels are fitted on training rows only. Saving stores the whole pipeline, so
a model reloaded in another session scores raw rows without a target column.

Categorical codes keep their nominal metadata, so trees split them as
categories; ``maxBins`` is sized from the dictionaries (plus one bin for the
unseen code).

A regression forest splits numbers at range borders only. So training rows that share all
ranges and categories are merged into weighted rows first, which allow the same splits with
the same gains. The work of growing trees then depends on the number of such combinations,
not on the number of rows. Tuned classifiers learn from ranges too, but from every single row.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import product
from multiprocessing.pool import ThreadPool

from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import Bucketizer, IndexToString, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabflow.operators.cutting import grid_predictions
from tabflow.operators.features import assembler, fit_indexers, non_null_rows, with_fold, with_split
from tabflow.operators.forests import ForestModel, Layout, fold_accuracy, grow_forest, packed_rows
from tabflow.session import materialize

CODE_SUFFIX = "_code"
RANGE_SUFFIX = "_range"


@dataclass(frozen=True)
class ModelSpec:
    """Features in model order, which of them are categories, target and task."""

    features: tuple[str, ...]
    categorical: tuple[str, ...]
    target: str
    task: str  # "classification" or "regression"
    key: str = "id"

    @property
    def numeric(self) -> tuple[str, ...]:
        return tuple(f for f in self.features if f not in self.categorical)

    @property
    def model_inputs(self) -> list[str]:
        return [f + CODE_SUFFIX if f in self.categorical else f for f in self.features]


# Price of a listing from four numbers and its area type
PRICE_SPEC = ModelSpec(
    features=("SquareFeet", "Bedrooms", "Bathrooms", "YearBuilt", "Neighborhood"),
    categorical=("Neighborhood",), target="Price", task="regression")

# Education of a bank contact from seven numbers and six categories
EDUCATION_SPEC = ModelSpec(
    features=("age", "job", "marital", "housing", "loan", "contact", "balance", "day", "month",
              "duration", "campaign", "pdays", "previous"),
    categorical=("job", "marital", "housing", "loan", "contact", "month"),
    target="education", task="classification")

# The tuning grid: tree depth and number of trees
DEPTHS = (5, 10, 15)
TREE_COUNTS = (20, 50, 100)


def usable_rows(df: DataFrame, spec: ModelSpec) -> DataFrame:
    """Rows whose features and target are all non-null (and a numeric target not NaN)."""
    cond = non_null_rows(df, [*spec.features, spec.target])
    if spec.task == "regression":
        cond = cond & ~F.isnan(F.col(spec.target))
    return df.where(cond)


def split_rows(df: DataFrame, spec: ModelSpec, seed: int = 42, train_percent: int = 60):
    """(train, test) by a seeded hash of the key; disjoint, complete, reproducible."""
    tagged = with_split(df, spec.key, seed, train_percent)
    return tagged.where(F.col("split") == "train"), tagged.where(F.col("split") == "test")


@dataclass
class Encoders:
    """Fitted feature encoding (and label coding for classification).

    With ``ranges``, numbers are replaced by the number of their range.
    """

    spec: ModelSpec
    indexers: object
    label: object | None
    ranges: Bucketizer | None = None

    @property
    def stages(self) -> list:
        if self.ranges is None:
            return [self.indexers, assembler(self.spec.model_inputs)]
        return [self.ranges, *self.merged_stages]

    @property
    def merged_stages(self) -> list:
        """The stages for rows from ``merge_rows``, whose numbers are ranges already."""
        inputs = [c + RANGE_SUFFIX if c in self.spec.numeric else c for c in self.spec.model_inputs]
        return [self.indexers, assembler(inputs)]

    @property
    def max_bins(self) -> int:
        arity = max(len(labels) for labels in self.indexers.labelsArray) + 1
        return max(32, arity)

    @property
    def classes(self) -> list[str]:
        return list(self.label.labels) if self.label is not None else []

    def encode(self, df: DataFrame) -> DataFrame:
        """Add ``features`` and, when the target is present, ``label``."""
        out = PipelineModel(self.stages).transform(df)
        if self.spec.target not in df.columns:
            return out
        if self.label is None:
            return out.withColumn("label", F.col(self.spec.target).cast("double"))
        coded = self.label.copy().setHandleInvalid("keep").transform(out)
        k = float(len(self.label.labels))
        return coded.withColumn("label", F.when(F.col("label") < k, F.col("label")))

    def encode_train(self, train: DataFrame) -> DataFrame:
        """Training rows with ``features`` and a ``label`` carrying class metadata."""
        out = PipelineModel(self.stages).transform(train)
        if self.label is None:
            return out.withColumn("label", F.col(self.spec.target).cast("double"))
        return self.label.transform(out)


def fit_encoders(train: DataFrame, spec: ModelSpec) -> Encoders:
    indexers = fit_indexers(train, list(spec.categorical), CODE_SUFFIX, keep_unseen=True)
    label = None
    if spec.task == "classification":
        label = StringIndexer(inputCol=spec.target, outputCol="label", stringOrderType="frequencyDesc",
                              handleInvalid="error").fit(train)
    return Encoders(spec, indexers, label)


# Ranges that a number is cut into, as many as a forest tells apart by default, and the rows
# that their borders are taken from, as many as Spark's forests look at for their splits
RANGES, BORDER_ROWS = 32, 10_000


def range_borders(values: Sequence[float], ranges: int = RANGES) -> list[float]:
    """Lower borders of at most ``ranges`` ranges that hold about equally many of ``values``.

    The first range has no lower border. Few distinct values get a range each.
    """
    ordered, distinct = sorted(values), sorted(set(values))
    if len(distinct) > ranges:
        distinct = sorted({ordered[0], *(ordered[len(ordered) * i // ranges] for i in range(1, ranges))})
    return distinct[1:] or distinct or [0.0]


def fit_ranges(train: DataFrame, spec: ModelSpec) -> Bucketizer:
    """Ranges of every number, from rows picked by a hash, so the same ones on every cluster."""
    numbers = [F.col(f"`{c}`").cast("double").alias(c) for c in spec.numeric]
    looked_at = train.select(F.xxhash64(spec.key, *spec.features).alias("_order"), *numbers).orderBy(
        "_order", *spec.numeric).limit(BORDER_ROWS).collect()
    splits = [[-float("inf"), *range_borders([r[c] for r in looked_at]), float("inf")] for c in spec.numeric]
    return Bucketizer(inputCols=list(spec.numeric), outputCols=[c + RANGE_SUFFIX for c in spec.numeric],
                      splitsArray=splits, handleInvalid="error")


def merge_rows(train: DataFrame, spec: ModelSpec, ranges: Bucketizer) -> DataFrame:
    """One row for all rows of a ``fold`` that share every range and category.

    ``label`` is their mean target, ``weight`` their number and ``spread`` the sum of squared
    distances from the mean. Merging by fold keeps folds apart, and leaves several rows
    of each combination for bootstrap samples to choose from.
    """
    target = F.col(f"`{spec.target}`").cast("double")
    groups = ranges.transform(train).groupBy("fold", *ranges.getOutputCols(), *[f"`{c}`" for c in spec.categorical])
    return groups.agg(F.avg(target).alias("label"), F.count(F.lit(1)).cast("double").alias("weight"),
                      (F.var_pop(target) * F.count(F.lit(1))).alias("spread"))


def training_set(train: DataFrame, spec: ModelSpec, encoders: Encoders, folds: int = 5) -> tuple[Encoders, DataFrame]:
    """The rows that forests of ``spec`` learn from, with their fold, and the encoders that scoring needs."""
    rows = with_folds(train, spec, folds)
    if spec.task == "classification":
        return encoders, in_fixed_partitions(encoders.encode_train(rows), spec)
    encoders = replace(encoders, ranges=fit_ranges(train, spec))
    merged = materialize(merge_rows(rows, spec, encoders.ranges), "merged")
    return encoders, in_fixed_partitions(PipelineModel(encoders.merged_stages).transform(merged), spec, merged.columns)


# Memory for one task's split statistics. Trees draw their random features in an order that
# depends on it, so it is the same on every cluster; eight fits at once fit a 1 GB heap.
SPLIT_MEMORY_MB = 32

# Training rows per partition. Bootstrap samples are drawn by partition. Small sets get few
# partitions: each pass over the data sends all trees grown so far to every one of them.
ROWS_PER_PARTITION = 250_000
_FEW_ROWS, _FIRST_PARTITIONS = 20_000, 8


def in_fixed_partitions(encoded: DataFrame, spec: ModelSpec, columns: Sequence[str] | None = None) -> DataFrame:
    """Features, label, fold and weight of the training rows, dealt the same way on every cluster.

    Partitions and the order inside them depend on the rows alone (on ``columns``, by default
    the key, target and features), so a forest fitted with one seed doesn't change with the
    number or size of executors.
    """
    order = [F.col(f"`{c}`") for c in columns or (spec.key, spec.target, *spec.features)]
    rows = encoded.count()
    partitions = min(1 + rows // _FEW_ROWS, _FIRST_PARTITIONS) + rows // ROWS_PER_PARTITION
    kept = [c for c in ("features", "label", "fold", "weight", "spread") if c in encoded.columns]
    return encoded.repartition(partitions, *order).sortWithinPartitions(*order).select(*kept)


def forest(spec: ModelSpec, max_bins: int = 32, seed: int = 42, **params):
    """A forest estimator; defaults are Spark's (20 trees, depth 5, bootstrap)."""
    cls = RandomForestClassifier if spec.task == "classification" else RandomForestRegressor
    # Remembering each row's tree node between passes halves the cost of deep
    # forests without changing the model; the cache is checkpointed to the
    # session's checkpoint folder every 10 passes.
    est = cls(featuresCol="features", labelCol="label", seed=seed, maxBins=max_bins, cacheNodeIds=True,
              maxMemoryInMB=SPLIT_MEMORY_MB)
    if spec.task == "classification":
        est = est.setImpurity("gini")
    else:
        est = est.setImpurity("variance")
    return est.setParams(**params) if params else est


def weighted(spec: ModelSpec) -> dict[str, str]:
    """The parameter with which a forest counts merged rows by their weight."""
    return {} if spec.task == "classification" else {"weightCol": "weight"}


def fit_forest(estimator, encoded: DataFrame):
    """Fit a forest and leave out its training summary.

    A classifier's summary holds the session, which can't be sent to tasks once the session
    has counted rows while writing them. A copy of the model has no summary.
    """
    return estimator.fit(encoded).copy()


def measure(prediction: Column, spec: ModelSpec) -> Column:
    """Accuracy of a classifier, or the root mean squared error over all rows that were merged, as an aggregate."""
    if spec.task == "classification":
        return F.coalesce(F.avg((prediction == F.col("label")).cast("double")), F.lit(float("nan")))
    error = prediction - F.col("label")
    squares = F.sum(F.col("weight") * error * error + F.col("spread"))
    return F.sqrt(F.try_divide(squares, F.sum("weight")))


def score(predicted: DataFrame, spec: ModelSpec) -> float:
    """The ``measure`` of the column ``prediction``."""
    return predicted.agg(measure(F.col("prediction"), spec)).first()[0]


def cross_validate(encoded_train: DataFrame, spec: ModelSpec, estimator, depths: Sequence[int] = DEPTHS,
                   tree_counts: Sequence[int] = TREE_COUNTS, folds: int = 5, fold_col: str = "fold",
                   parallelism: int = 8):
    """Score every (depth, tree count) by k-fold CV; refit the best on all rows.

    Folds come from ``fold_col``. For each fold, one forest of the largest size and depth
    is grown on the other folds. The smaller forests of the grid are its first trees, and the
    shallower ones are its trees cut at their depth, so each tree is grown once and each row is
    scored once. The grid is ordered fewer trees first, then lower depth, so the first
    best score wins ties in that order. Returns the refitted best model and a list of
    (max_depth, num_trees, score, best).
    """
    sizes, limits = sorted(set(tree_counts)), sorted(set(depths))
    grid = list(product(sizes, limits))

    def scores_of(fold: int) -> list[float]:
        largest = estimator.copy().setParams(maxDepth=limits[-1], numTrees=sizes[-1])
        grown = fit_forest(largest, encoded_train.where(F.col(fold_col) != fold))
        scored = grid_predictions(grown, encoded_train.where(F.col(fold_col) == fold), limits, sizes)
        return list(scored.agg(*[measure(F.col("predictions")[i], spec).alias(f"score{i}") for i in range(len(grid))]).first())

    with ThreadPool(parallelism) as pool:
        found = pool.map(scores_of, range(folds), chunksize=1)
    means, best = mean_scores(found, spec)
    size, depth = grid[best]
    model = fit_forest(estimator.copy().setParams(maxDepth=depth, numTrees=size), encoded_train)
    return model, [(depth, size, means[i], i == best) for i, (size, depth) in enumerate(grid)]


def mean_scores(found: Sequence[Sequence[float]], spec: ModelSpec) -> tuple[list[float], int]:
    """Mean score of each grid point over all folds, and the index of the best one."""
    means = [sum(scores) / len(found) for scores in zip(*found)]
    return means, first_best(means, larger_is_better=spec.task == "classification")


def cross_validate_classes(encoded_train: DataFrame, spec: ModelSpec, encoders: Encoders, depths: Sequence[int] = DEPTHS,
                           tree_counts: Sequence[int] = TREE_COUNTS, folds: int = 5, seed: int = 42, parallelism: int = 2):
    """``cross_validate`` for classes, over rows whose numbers are ranges.

    Deep trees of classes have many nodes with few rows each. They are grown where those rows
    are, see ``tabflow.operators.forests``.
    """
    sizes, limits = sorted(set(tree_counts)), sorted(set(depths))
    grid = list(product(sizes, limits))
    layout = Layout(tuple(f in spec.categorical for f in spec.features), encoders.max_bins, len(encoders.classes))
    packed = packed_rows(encoded_train, layout).persist()
    rows = encoded_train.count()

    def scores_of(fold: int) -> list[float]:
        # Not kept under a name, so that the driver can let go of the forest once it has been sent
        return fold_accuracy(packed, layout, grow_forest(packed, layout, rows, sizes[-1], limits[-1], fold, seed),
                             fold, limits, sizes)

    try:
        with ThreadPool(parallelism) as pool:
            found = pool.map(scores_of, range(folds), chunksize=1)
        means, best = mean_scores(found, spec)
        size, depth = grid[best]
        model = ForestModel(layout, grow_forest(packed, layout, rows, size, depth, seed=seed), depth)
    finally:
        packed.unpersist()
    return model, [(depth, size, means[i], i == best) for i, (size, depth) in enumerate(grid)]


def predict_together(forests: Sequence, rows: DataFrame, spec: ModelSpec) -> DataFrame:
    """``rows`` with the ``prediction`` that one forest of all the given forests' trees makes.

    Of classes with equal votes, the first one wins, as in a single forest.
    """
    votes = "rawPrediction" if spec.task == "classification" else "prediction"
    columns = rows.columns
    for i, forest_part in enumerate(forests):
        vote = vector_to_array(votes) if spec.task == "classification" else F.col(votes) * forest_part.getNumTrees
        scored = forest_part.transform(rows)
        rows = scored.select(*columns, *[f"_votes{j}" for j in range(i)], vote.alias(f"_votes{i}"))
    total = F.col("_votes0")
    for i in range(1, len(forests)):
        total = (F.zip_with(total, f"_votes{i}", lambda a, b: a + b) if spec.task == "classification"
                 else total + F.col(f"_votes{i}"))
    if spec.task == "classification":
        together = (F.array_position(total, F.array_max(total)) - 1).cast("double")
    else:
        together = total / sum(x.getNumTrees for x in forests)
    return rows.select(*columns, together.alias("prediction"))


def first_best(scores: Sequence[float], larger_is_better: bool) -> int:
    """Index of the best score, the first one when several are equal."""
    return scores.index(max(scores) if larger_is_better else min(scores))


def assemble_model(encoders: Encoders, fitted_forest) -> PipelineModel:
    """One pipeline from raw features to a (decoded) prediction.

    The label indexer stays out: rows to score may hold labels unseen in training.
    """
    stages = list(encoders.stages)
    if encoders.label is not None:
        stages += [fitted_forest,
                   IndexToString(inputCol="prediction", outputCol="predicted_label", labels=encoders.classes)]
    else:
        stages += [fitted_forest]
    return PipelineModel(stages)


def fit_model(train: DataFrame, spec: ModelSpec, encoders: Encoders | None = None, seed: int = 42, **params):
    """Fit encoders and one forest on ``train``; returns (model, encoders)."""
    encoders, rows = training_set(train, spec, encoders or fit_encoders(train, spec))
    fitted = fit_forest(forest(spec, encoders.max_bins, seed, **weighted(spec), **params), rows)
    return assemble_model(encoders, fitted), encoders


def predict(model: PipelineModel, df: DataFrame) -> DataFrame:
    """``df`` with probability (array, classification), prediction_code and prediction.

    Every input row is kept; no target column is needed.
    """
    out = model.transform(df)
    if "predicted_label" in out.columns:
        return out.withColumns({
            "probability": vector_to_array(F.col("probability")),
            "prediction_code": F.col("prediction"),
        }).withColumn("prediction", F.col("predicted_label"))
    return out


def predict_by_ranges(model: PipelineModel, df: DataFrame, spec: ModelSpec) -> DataFrame:
    """``df`` with ``prediction``, found once for all rows that share every range and category.

    A model that starts by cutting numbers into ranges can't tell such rows apart, and looking
    up a stored prediction takes less time than going through all trees. Reads ``df`` twice. Other
    models predict row by row.
    """
    ranges, *others = model.stages
    if spec.task == "classification" or not isinstance(ranges, Bucketizer):
        return predict(model, df)
    shared = [*ranges.getOutputCols(), *spec.categorical]
    rows = ranges.transform(df)
    told_apart = rows.select(*shared).distinct()
    known = materialize(PipelineModel(others).transform(told_apart).select(
        *[F.col(f"`{c}`").alias(f"_known{i}") for i, c in enumerate(shared)], "prediction"), "predictions")
    same = [F.col(f"`{c}`").eqNullSafe(F.col(f"_known{i}")) for i, c in enumerate(shared)]
    return rows.join(known, same, "left").select(*[F.col(f"`{c}`") for c in df.columns], "prediction")


def save_model(model: PipelineModel, path: str, overwrite: bool = False) -> None:
    """Save the whole pipeline; an existing path fails unless ``overwrite``."""
    writer = model.write()
    if overwrite:
        writer = writer.overwrite()
    writer.save(path)


def load_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)


def check_inputs(df: DataFrame, spec: ModelSpec) -> None:
    """Raise naming every feature column the input lacks."""
    missing = [c for c in spec.features if c not in df.columns]
    if missing:
        raise ValueError(f"input lacks the model's feature columns: {missing}")


def with_folds(df: DataFrame, spec: ModelSpec, folds: int = 5, seed: int = 42) -> DataFrame:
    return with_fold(df, spec.key, seed, folds)


def new_session(spark: SparkSession) -> SparkSession:
    """A separate session (own SQL settings and views) on the same cluster."""
    return spark.newSession()
