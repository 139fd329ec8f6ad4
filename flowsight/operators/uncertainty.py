"""How sure a comparison of models is: bootstrap intervals of their measures in one pass over the scores."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from flowsight.functions.labels import MALICIOUS
from flowsight.operators.evaluation import DEFAULT_MODEL_ORDER, model_comparison, negatives_below
from flowsight.session import reliable, ship_package

#: Sums that a redraw keeps of each model.
_SUMS = ["actual", "predicted", "both", "positives", "negatives", "positive_places", "negative_places"]


def poisson_draws(row_ids: np.ndarray, redraws: int, seed: int = 11) -> np.ndarray:
    """How often each row is in each redraw: Poisson with mean 1, from hashes of row id and redraw alone."""
    words = -(-redraws // 4)
    with np.errstate(over="ignore"):
        x = row_ids.astype(np.uint64)[:, None] * np.uint64(words) + np.arange(words, dtype=np.uint64)
        x = (x + np.uint64(seed)) * np.uint64(0x9E3779B97F4A7C15)
        for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
            x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
        x ^= x >> np.uint64(31)
    return _POISSON[x.view(np.uint16)[:, :redraws]]


_STEPS = np.cumsum(np.exp(-1) / np.cumprod([1, *range(1, 9)]))
_POISSON = np.searchsorted(_STEPS, (np.arange(65536) + 0.5) / 65536).astype(np.float32)


def redraw_sums(scored: DataFrame, redraws: int = 1000, positive: str = MALICIOUS) -> pd.DataFrame:
    """For each redraw and model of ``scored`` (model, row_id, actual, predicted, score): the sums behind F1 and AUC.

    A row's place is the share of the other class that it outranks, in the full
    table.  A redraw's AUC is the mean place of its positives plus that of its
    negatives, less the AUC of all rows, but for terms that vanish as rows grow.
    So each task keeps a few sums for each redraw, and the rows are read once.
    """
    ship_package(scored.sparkSession)
    places = negatives_below(scored, positive=positive)
    rows = scored.join(places, (scored["model"] == places["place_model"]) & (scored["score"] == places["place_score"]), "left") \
        .select("model", "row_id", (F.col("actual") == positive).alias("actual"), (F.col("predicted") == positive).alias("predicted"),
                "positive_place", "negative_place")

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for model, part in batch.groupby("model"):
                for at in range(0, len(part), 2048):
                    x = part.iloc[at:at + 2048]
                    actual, predicted = x["actual"].to_numpy(float), x["predicted"].to_numpy(float)
                    ranked = x["positive_place"].notna().to_numpy(float)
                    values = np.stack([actual, predicted, actual * predicted, actual * ranked, (1 - actual) * ranked,
                                       actual * x["positive_place"].fillna(0), (1 - actual) * x["negative_place"].fillna(0)])
                    totals[model] = totals.get(model, 0) + values @ poisson_draws(x["row_id"].to_numpy(), redraws)
        for model, sums in totals.items():
            yield pd.DataFrame(sums.T, columns=_SUMS).assign(model=model, redraw=np.arange(redraws))

    return (rows.mapInPandas(add, ", ".join(f"{c} double" for c in _SUMS) + ", model string, redraw long")
            .groupBy("model", "redraw").agg(*[F.sum(c).alias(c) for c in _SUMS]).toPandas())


def model_uncertainty(scored: DataFrame, redraws: int = 1000, positive: str = MALICIOUS, order=DEFAULT_MODEL_ORDER) -> DataFrame:
    """95% intervals of each model's AUC and F1, and which models can't be told apart from the best.

    ``scored`` holds model, row_id, actual, predicted and score.  Redraws take rows
    with replacement, each with its scores by all models, so that models are
    compared on the same rows.  Returns model, metric ('roc_auc' or 'f1'), value,
    lower_ci, upper_ci and tied_with_best.  A model without scores has no AUC.
    The driver gets one row for each model and redraw.
    """
    exact = model_comparison(scored, positive).toPandas().set_index("model").rename(columns={"f1_positive": "f1"})
    sums = redraw_sums(reliable(scored), redraws, positive)
    rank = {name: k for k, name in enumerate(order)}
    rows = []
    with np.errstate(invalid="ignore", divide="ignore"):
        sums["f1"] = (2 * sums["both"] / (sums["actual"] + sums["predicted"])).fillna(0)
        sums["roc_auc"] = (sums["positive_places"] / sums["positives"] + sums["negative_places"] / sums["negatives"]
                           - sums["model"].map(exact["roc_auc"].astype(float))).clip(0, 1)
    for metric in ("roc_auc", "f1"):
        values = exact[metric].dropna().astype(float)
        drawn = sums.pivot(index="redraw", columns="model", values=metric)
        best = min(values.index, key=lambda m: (-values[m], rank.get(m, len(rank)), m), default=None)
        for model, value in values.items():
            low, high = np.nanpercentile(drawn[model], [2.5, 97.5])
            behind = np.nanpercentile(drawn[best] - drawn[model], 2.5)
            rows.append((model, metric, float(value), float(low), float(high), bool(model == best or behind <= 0)))
    return scored.sparkSession.createDataFrame(
        rows, "model string, metric string, value double, lower_ci double, upper_ci double, tied_with_best boolean")
