"""Training workflows of the two presets.

* basic: working sample of 50,000 rows (positive ATTACK), numeric features
  with missing and infinite values as 0, a random 70/30 split and a 100-tree
  forest;
* full: sample of 200,000 rows (positive MALICIOUS), numeric features scaled
  by population deviation fitted on training rows plus the raw protocol, a
  stratified 80/20 split, SMOTE on training rows only, then a 200-tree
  forest and a logistic regression.

Intermediate results that several steps reuse (the sample, the split) are
checkpointed to the cluster's checkpoint folder, which both cuts their
lineage and survives executor loss.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, functions as F

from flowsight.functions.labels import ATTACK, MALICIOUS, NEGATIVE
from flowsight.operators import features as feats
from flowsight.operators import models, sampling
from flowsight.operators.cleaning import numeric_feature_columns
from flowsight.operators.rebalance import smote
from flowsight.session import reliable


@dataclass(frozen=True)
class Preset:
    positive: str
    rows: int | None
    test_share: float
    stratified: bool
    trees: int
    max_depth: int = 20
    categorical: tuple = ()
    scale: bool = False
    rebalance: bool = False


BASIC = Preset(positive=ATTACK, rows=50_000, test_share=0.3, stratified=False, trees=100)
FULL = Preset(positive=MALICIOUS, rows=200_000, test_share=0.2, stratified=True, trees=200,
              categorical=("protocol",), scale=True, rebalance=True)


@dataclass
class Prepared:
    train: DataFrame
    test: DataFrame
    names: list[str]
    positive: str


def prepare(flows: DataFrame, preset: Preset, seed: int = 42, sampled: bool = False) -> Prepared:
    """Sample, split and assemble features for a preset; SMOTE the training rows.

    ``sampled`` says that ``flows`` already is the preset's working sample.
    """
    if sampled:
        sample = flows
    else:
        sample, _ = sampling.read_sampled(flows, rows=preset.rows, positive=preset.positive, seed=seed,
                                          keep_row_id=True)
        sample = reliable(sample)
    if preset.stratified:
        split = sampling.stratified_split(sample, preset.test_share, positive=preset.positive, seed=seed,
                                          keep_row_id=True)
    else:
        split = sampling.random_split(sample, preset.test_share, seed=seed, keep_row_id=True)
    split = reliable(split)
    if preset.categorical:
        numeric, categorical = feats.feature_names(split, categorical=preset.categorical,
                                                   id_columns=(sampling.ROW_ID,))
    else:
        numeric, categorical = numeric_feature_columns(split, exclude=("label", "timestamp", sampling.ROW_ID)), []
    if preset.scale:
        train_rows = split.where(F.col("split") == "train")
        filled = train_rows.select(*[feats._filled(c, split.schema[c].dataType).alias(c) for c in numeric])
        factors = feats.factors_dict(feats.fit_scale_factors(filled))
    else:
        factors = {}
    x = feats.assemble(split, factors, numeric, categorical, positive=preset.positive,
                       keep=("split", sampling.ROW_ID))
    train = x.where(F.col("split") == "train").drop("split")
    test = x.where(F.col("split") == "test").drop("split", sampling.ROW_ID)
    if preset.rebalance:
        train = smote(train, seed=seed).drop("synthetic")
    else:
        train = train.drop(sampling.ROW_ID)
    train = reliable(train)
    return Prepared(train, test, numeric + categorical, preset.positive)


def forest_for(preset: Preset, seed: int = 42):
    return models.random_forest(num_trees=preset.trees, max_depth=preset.max_depth, seed=seed)


def held_out_scores(model, prepared: Prepared) -> DataFrame:
    """(actual, predicted, score) for every held-out row."""
    return models.score(model, prepared.test, prepared.positive, NEGATIVE, keep=("label",)) \
        .withColumnRenamed("label", "actual").select("actual", "predicted", "score")


def train_random_forest(spark: SparkSession, flows: DataFrame, preset: Preset = BASIC) -> DataFrame:
    prepared = prepare(flows, preset)
    model = models.fit(forest_for(preset), prepared.train, prepared.positive)
    return held_out_scores(model, prepared)


def train_logistic(spark: SparkSession, flows: DataFrame, preset: Preset = FULL) -> DataFrame:
    prepared = prepare(flows, preset)
    n = prepared.train.count()
    model = models.fit(models.logistic(n_rows=n, c=1.0, max_iter=200), prepared.train, prepared.positive)
    return held_out_scores(model, prepared)


def train_models(spark: SparkSession, flows: DataFrame, preset: Preset = FULL, sampled: bool = False):
    """Fit the forest and the logistic regression on one prepared training set.

    Returns (prepared set, {name: model}).
    """
    prepared = prepare(flows, preset, sampled=sampled)
    n = prepared.train.count()
    fitted = {
        "random_forest": models.fit(forest_for(preset), prepared.train, prepared.positive),
        "logistic": models.fit(models.logistic(n_rows=n), prepared.train, prepared.positive),
    }
    return prepared, fitted


def scored_by_model(prepared: Prepared, fitted: dict) -> DataFrame:
    """Held-out scores of several models in one (model, actual, predicted, score) table."""
    out = None
    for name, model in fitted.items():
        s = held_out_scores(model, prepared).withColumn("model", F.lit(name))
        out = s if out is None else out.unionByName(s)
    return out.select("model", "actual", "predicted", "score")
