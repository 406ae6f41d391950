"""Model operators: feature assembly, keyed hold-out split, fitting, scoring and importances.

Models are ``PipelineModel``s of a ``VectorAssembler`` over the eight gold features followed by
the classifier, so the feature order is stored with the model and cannot drift between
training and scoring.
"""

from __future__ import annotations

from pyspark import SparkContext, StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tardy import schemas
from tardy.functions import bucket, is_missing

SPLIT_SEED = 42
TRAIN_PERCENT = 80


class SingleClassError(ValueError):
    """The training rows hold only one class, so no late probability can be learned."""


def complete_features(df: DataFrame, features=tuple(schemas.FEATURES)) -> DataFrame:
    """Rows whose eight features are all present (not NULL, not NaN); infinities are kept."""
    cond = F.lit(True)
    for c in features:
        cond = cond & ~is_missing(F.col(c).cast("double"))
    return df.where(cond)


def assemble_features(gold: DataFrame, features=tuple(schemas.FEATURES)) -> DataFrame:
    """``shipment_id``, the features as an ordered ``array<double>``, and ``is_late``."""
    kept = complete_features(gold, features)
    return kept.select(
        "shipment_id",
        F.array(*[F.col(c).cast("double") for c in features]).alias("features"),
        F.col("is_late").cast("int").alias("is_late"),
    )


def holdout_split(df: DataFrame, seed: int = SPLIT_SEED, train_percent: int = TRAIN_PERCENT) -> DataFrame:
    """Adds ``split`` ('train' or 'test') from a hash of the shipment id and the seed.

    The split of a row depends only on its id and the seed, never on partitioning or order.
    """
    return df.withColumn(
        "split",
        F.when(bucket("shipment_id", str(seed)) < train_percent, "train").otherwise("test"),
    )


def training_rows(gold: DataFrame, seed: int = SPLIT_SEED, partitions: int | None = None) -> DataFrame:
    """Labelled gold rows with complete features and their split, in a fixed layout.

    Forest bootstrapping draws per partition, so rows are hash-partitioned on the shipment id
    and sorted within partitions: the same rows always give the same model. In every pass a forest
    shuffles the statistics of all its nodes once per partition, however few rows that holds, so
    there are no more partitions than keep the cores busy.
    """
    spark = gold.sparkSession
    n = partitions or min(int(spark.conf.get("spark.sql.shuffle.partitions")), 3 * spark.sparkContext.defaultParallelism)
    rows = holdout_split(complete_features(gold.where(F.col("is_late").isNotNull())), seed)
    return rows.repartition(n, "shipment_id").sortWithinPartitions("shipment_id")


def assembler(features=tuple(schemas.FEATURES)) -> VectorAssembler:
    return VectorAssembler(inputCols=list(features), outputCol="features", handleInvalid="skip")


def logistic_pipeline() -> Pipeline:
    """Binomial logistic regression: intercept, no regularisation, standardised, 100 iterations."""
    lr = LogisticRegression(
        featuresCol="features",
        labelCol="is_late",
        family="binomial",
        maxIter=100,
        regParam=0.0,
        elasticNetParam=0.0,
        standardization=True,
        fitIntercept=True,
    )
    return Pipeline(stages=[assembler(), lr])


FOREST_SETTINGS = {"num_trees": 100, "max_depth": 8, "feature_subset_strategy": "sqrt", "seed": 42}


def forest_pipeline(num_trees=100, max_depth=8, subset="sqrt", seed=42) -> Pipeline:
    """Random forest: Gini impurity, 32 bins, bootstrap samples.

    ``maxMemoryInMB`` lets each pass over the data split more tree nodes at once (fewer passes
    for 100 deep trees). Each row's position in the trees is found anew in every pass: a cache of
    positions holds a number per tree and row for several passes, many times the size of the rows,
    and spills to disk. Neither setting changes the fitted forest.
    """
    rf = RandomForestClassifier(
        featuresCol="features",
        labelCol="is_late",
        numTrees=num_trees,
        maxDepth=max_depth,
        featureSubsetStrategy=subset,
        seed=seed,
        impurity="gini",
        maxBins=32,
        bootstrap=True,
        maxMemoryInMB=1024,
    )
    return Pipeline(stages=[assembler(), rf])


def check_two_classes(class_counts: dict) -> None:
    """Raise a clear error unless both late and on-time rows are present."""
    if class_counts.get(0, 0) == 0 or class_counts.get(1, 0) == 0:
        raise SingleClassError(
            f"training rows hold a single class {dict(class_counts)}; "
            "a late-delivery model needs both late and on-time shipments"
        )


def fit(pipeline: Pipeline, train: DataFrame) -> PipelineModel:
    """Fit with the label cast to double, as Spark ML classifiers expect."""
    return pipeline.fit(train.withColumn("is_late", F.col("is_late").cast("double")))


#: Rows times trees of one round of a forest fit, and the fewest trees that a round may have.
ROUND_DRAWS = 300_000_000
ROUND_TREES = 10


def fit_forest(train: DataFrame, draws: int = ROUND_DRAWS) -> PipelineModel:
    """Fits the forest of ``FOREST_SETTINGS`` on all of ``train``: in one round, or in rounds of fewer trees on many rows.

    While Spark fits trees, it keeps with each row how often that row counts in each of them. For 100 trees that is
    several times the size of the row, and what exceeds the memory goes to disk. Trees of a forest do not depend on
    each other, so rounds with seeds of their own give a forest of the same kind.
    """
    trees, seed = FOREST_SETTINGS["num_trees"], FOREST_SETTINGS["seed"]
    rounds = -(-trees // max(ROUND_TREES, min(trees, draws // max(train.count(), 1))))
    sizes = [trees // rounds + (i < trees % rounds) for i in range(rounds)]
    # Seeds lie far apart, as each partition draws with the seed plus its own number.
    fitted = [fit(forest_pipeline(num_trees=n, seed=seed + i * 1_000_003), train) for i, n in enumerate(sizes)]
    return fitted[0] if rounds == 1 else PipelineModel([fitted[0].stages[0], joined_forest([m.stages[-1] for m in fitted])])


def joined_forest(parts: list[RandomForestClassificationModel]) -> RandomForestClassificationModel:
    """One forest of the trees of several, with the settings of the first."""
    first, trees = parts[0], [tree._java_obj for part in parts for tree in part.trees]
    gateway, ml = SparkContext._gateway, SparkContext._jvm.org.apache.spark.ml.classification
    array = gateway.new_array(ml.DecisionTreeClassificationModel, len(trees))
    for i, tree in enumerate(trees):
        array[i] = tree
    # Python has no constructor for a forest of given trees.
    forest = RandomForestClassificationModel(ml.RandomForestClassificationModel(first.uid, array, first.numFeatures, first.numClasses))
    for param, value in first.extractParamMap().items():
        forest.set(forest.getParam(param.name), value)
    forest.set(forest.numTrees, len(trees))
    return forest


def late_probability(model: PipelineModel, df: DataFrame, out: str = "delay_risk_score") -> DataFrame:
    """Scores rows: the model's probability of the late class as a double column ``out``.

    Rows with a missing feature are dropped by the assembler; all input columns are kept.
    """
    scored = model.transform(df)
    return scored.withColumn(out, vector_to_array("probability")[1]).drop(
        "features", "rawPrediction", "probability", "prediction"
    )


def persisted(df: DataFrame) -> DataFrame:
    """Keep training rows in memory (spilling to disk) while several models read them."""
    return df.persist(StorageLevel.MEMORY_AND_DISK)
