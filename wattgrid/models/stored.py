"""Networks stored as table rows, judged against the features of today.

A stored model names its features in input order and carries their means and
scales, so it is matched with feature rows by name, whatever order or number of
features those have now.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattgrid.models.mlp import BN_EPS, LEAK
from wattgrid.models.training import beside_models


def named_features(models: DataFrame) -> DataFrame:
    """One row per model and feature that it names: ``entity, feature, position`` (from 1), ``stored_mean, stored_scale``."""
    parts = models.select("entity", F.posexplode(F.arrays_zip("features", "feature_means", "feature_scales")).alias("_i", "f"))
    return parts.select(
        "entity", F.col("f.features").alias("feature"), (F.col("_i") + 1).cast("int").alias("position"),
        F.col("f.feature_means").alias("stored_mean"), F.col("f.feature_scales").alias("stored_scale"))


def missing_features(rows: DataFrame, entities: DataFrame, n_all: int) -> tuple[DataFrame, DataFrame]:
    """How many of an entity's ``rows`` lack each feature of its vector, and how many rows it has.

    ``rows`` has ``entity`` and ``x_all``, ``entities`` its ``positions`` and ``feature_names``.
    """
    gaps = F.array(*[F.count_if(F.col("x_all")[i].isNull()) for i in range(n_all)])
    per = rows.groupBy("entity").agg(F.count(F.lit(1)).alias("n_rows"), gaps.alias("_gaps"))
    own = per.join(entities, "entity").select("entity", F.explode(F.arrays_zip(
        F.col("feature_names").alias("feature"), F.transform("positions", lambda i: F.element_at("_gaps", i + 1)).alias("n"))).alias("f"))
    return own.select("entity", "f.feature", F.col("f.n").alias("n_missing")), per.select("entity", "n_rows")


def drift(models: DataFrame, scalers: DataFrame, missing: DataFrame, sizes: DataFrame) -> DataFrame:
    """One row per model and feature: how far the feature has moved since training, and how often it is missing.

    ``scalers`` holds today's ``mean`` and ``scale`` per (entity, feature); ``missing``
    and ``sizes`` are as of ``missing_features``. A feature without a place in the
    entity's vector is missing from all of its rows.
    """
    now = scalers.select("entity", "feature", F.col("mean").alias("current_mean"), F.col("scale").alias("current_scale"))
    rows = named_features(models).join(now, ["entity", "feature"], "left").join(missing, ["entity", "feature"], "left")
    return rows.join(sizes, "entity", "left").select(
        "entity", "feature", "position", "stored_mean", "stored_scale", "current_mean", "current_scale",
        ((F.col("current_mean") - F.col("stored_mean")) / F.col("stored_scale")).alias("shift"),
        F.coalesce("n_missing", "n_rows", F.lit(0)).cast("bigint").alias("n_missing"),
    )


def after_first_layer(layers: list, sums: np.ndarray) -> np.ndarray:
    """Output of a stored network, given the weighted sums (with biases) of its first layer's units."""
    for i, layer in enumerate(layers):
        if i:
            sums = sums @ np.reshape(layer["weights"], (layer["n_out"], layer["n_in"])).T + np.asarray(layer["biases"])
        if layer["norm_means"] is not None:
            mean, variance, gain, shift = (np.asarray(layer[f"norm_{k}"]) for k in ("means", "variances", "gains", "shifts"))
            sums = gain * (sums - mean) / np.sqrt(variance + BN_EPS) + shift
            sums = np.maximum(sums, LEAK * sums)
    return sums[:, 0]


SQUARES = "entity string, feature string, n long, squares double, squares_without double"


def _squares(keys: tuple, rows: pd.DataFrame, models: pd.DataFrame) -> pd.DataFrame:
    """Squared errors of one model over some rows, as it is and with one feature after the other at its mean."""
    if rows.empty or models.empty:
        kinds = {"entity": str, "feature": str, "n": int, "squares": float, "squares_without": float}
        return pd.DataFrame({name: pd.Series(dtype=kind) for name, kind in kinds.items()})
    model, first = models.iloc[0], models.iloc[0]["layers"][0]
    scaled = (np.array(rows["x"].tolist(), dtype=float) - np.asarray(model["feature_means"])) / np.asarray(model["feature_scales"])
    weights = np.reshape(first["weights"], (first["n_out"], first["n_in"])).T
    sums, target = scaled @ weights + np.asarray(first["biases"]), rows["y"].to_numpy(dtype=float)

    def squares(sums: np.ndarray) -> float:
        return float(np.square(after_first_layer(model["layers"], sums) * model["target_scale"] + model["target_mean"] - target).sum())

    # A feature at its mean is 0 once scaled, so its share of the first layer's sums goes.
    without = [squares(sums - scaled[:, [i]] * weights[i]) for i in range(len(weights))]
    return pd.DataFrame({"entity": keys[0], "feature": list(model["features"]), "n": len(rows), "squares": squares(sums), "squares_without": without})


def importance(models: DataFrame, rows: DataFrame, entities: DataFrame, all_features: list[str], splits: int | None = None) -> DataFrame:
    """How much each stored model's error over ``rows`` grows when a feature is held at the model's mean.

    ``rows`` are complete rows (``entity, ts, x_all, y``). Errors are null for
    entities without rows and for models naming a feature that the entity's vector
    (``feature_names`` of ``entities``) lacks. Only sums of squares leave the tasks.
    """
    known = models.join(entities.select("entity", "feature_names"), "entity").where(F.size(F.array_except("features", "feature_names")) == 0)
    names = F.array(*map(F.lit, all_features))
    places = known.select("entity", F.transform("features", lambda f: F.array_position(names, f).cast("int")).alias("_places"))
    inputs = rows.join(places, "entity").select("entity", "ts", "y", F.transform("_places", lambda i: F.element_at("x_all", i)).alias("x"))
    sums = beside_models(inputs, known.drop("feature_names"), _squares, SQUARES, splits).groupBy("entity", "feature").agg(
        F.sum("n").alias("n"), F.sum("squares").alias("squares"), F.sum("squares_without").alias("squares_without"))
    sizes = rows.groupBy("entity").agg(F.count(F.lit(1)).alias("n_rows"))
    out = named_features(models).join(sums, ["entity", "feature"], "left").join(sizes, "entity", "left")
    return out.select(
        "entity", "feature", F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"),
        F.sqrt(F.col("squares") / F.col("n")).alias("rmse"), F.sqrt(F.col("squares_without") / F.col("n")).alias("rmse_without"),
    ).withColumn("importance", F.col("rmse_without") - F.col("rmse"))
