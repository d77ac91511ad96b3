"""Spark ML models of account behaviour, trained on postings."""

from __future__ import annotations

from collections.abc import Iterable
from functools import partial

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame

from ledgerspark.functions import money
from ledgerspark.functions.literals import literal
from ledgerspark.operators.frames import aggregate_by
from ledgerspark.operators.joins import LookupTable
from ledgerspark.operators.versions import START
from ledgerspark.plans.valuation import DEBIT, split_posting_legs
from ledgerspark.runtime import cached, run_in_parallel, materialize_measured

_IS_DEBIT = f"side = '{DEBIT}'"
_ABS_AMOUNT = "coalesce(abs(CAST(amount AS double)), 0)"
_FEATURES = ("debits", "credits", "counterparties", "mean_size")
_STDDEV_EPSILON = 1e-12


def segment_accounts(
    postings: DataFrame, num_segments: int = 8, num_runs: int = 3
) -> DataFrame:
    """Assign each account a k-means ``segment`` and its ``distance`` from the segment's mean.

    The features are debit leg count, credit leg count, counterparty count and mean absolute leg
    amount, each log-transformed and standardised. The lowest-cost of ``num_runs`` fits is used.
    """
    features, has_variance = _standardise_features(_build_account_features(postings))
    centroids = (
        _fit_best_centroids(features, num_segments, num_runs)
        if has_variance
        else [[0.0] * len(_FEATURES)]
    )
    distances = f"array({', '.join(_squared_distance_expr(map(literal, c)) for c in centroids)})"
    labelled = features.selectExpr("*", f"{distances} AS distances").selectExpr(
        "*",
        "CAST(array_position(distances, array_min(distances)) - 1 AS int) AS segment",
    )
    means = aggregate_by(
        labelled, ["segment"], *(f"avg({name}) AS usual_{name}" for name in _FEATURES)
    )
    distance = f"sqrt({_squared_distance_expr(f'usual_{name}' for name in _FEATURES)}) AS distance"
    with_means = LookupTable(means, ["segment"], num_segments).attach(labelled)
    return with_means.selectExpr("account_rk", "leg_count", "segment", distance)


def predict_account_sides(
    postings: DataFrame, accounts: DataFrame, test_modulus: int = 5
) -> DataFrame:
    """Return ``label``, ``role`` and predicted probability ``p_active`` per account with postings.

    The label comes from the account's latest version, if its ``char_type`` is valid. Labelled
    accounts whose key is divisible by ``test_modulus`` form the test set. The rest train a logistic
    regression that classifies accounts as active or passive from their debit and credit mix, by
    count and by amount.
    """
    label_cases = (
        f"WHEN {literal(money.ACTIVE)} THEN 1 WHEN {literal(money.PASSIVE)} THEN 0"
    )
    label_expr = f"max_by(CASE char_type {label_cases} END, {START}) AS label"
    labels = aggregate_by(accounts, ["account_rk"], label_expr)
    account_stats = aggregate_by(
        split_posting_legs(postings),
        ["account_rk"],
        "count(*) AS legs",
        f"count_if({_IS_DEBIT}) AS debits",
        f"sum({_ABS_AMOUNT}) AS size",
        f"sum(if({_IS_DEBIT}, {_ABS_AMOUNT}, 0)) AS debit_size",
    )
    dataset = account_stats.join(labels, "account_rk", "left").selectExpr(
        "account_rk",
        "label",
        f"CASE WHEN label IS NULL THEN 'unlabelled' WHEN account_rk % {test_modulus} = 0 THEN 'test'"
        " ELSE 'train' END AS role",
        "array(debits / legs, (debits + 2) / (legs + 4), (debit_size + 1) / (size + 2), ln(legs))"
        " AS traits",
    )
    dataset, active_share = materialize_measured(
        dataset, "behaviour", "avg(if(role = 'train', label, NULL))"
    )
    training = dataset.filter("role = 'train'").withColumn(
        "features", array_to_vector("traits")
    )
    if active_share in (None, 0, 1):
        p_active = literal(0.5 if active_share is None else active_share)
    else:
        model = LogisticRegression(regParam=0.01, tol=1e-4).fit(training)
        weights = model.coefficients.toArray().tolist()
        terms = (f"{literal(w)} * traits[{i}]" for i, w in enumerate(weights))
        p_active = f"1 / (1 + exp(-({literal(model.intercept)} + {' + '.join(terms)})))"
    return dataset.selectExpr("account_rk", "label", "role", f"{p_active} AS p_active")


def _build_account_features(postings: DataFrame) -> DataFrame:
    """Build log-scaled features for each account.

    Counterparties are counted with a two-stage aggregation to avoid skew from high-volume accounts.
    """
    account_pairs = aggregate_by(
        split_posting_legs(postings),
        ["account_rk", "other_account_rk"],
        "count(*) AS legs",
        f"count_if({_IS_DEBIT}) AS debit_legs",
        f"sum({_ABS_AMOUNT}) AS size",
    )
    return aggregate_by(
        account_pairs,
        ["account_rk"],
        "sum(legs) AS leg_count",
        "log1p(sum(debit_legs)) AS debits",
        "log1p(sum(legs - debit_legs)) AS credits",
        "log1p(count(*)) AS counterparties",
        "log1p(sum(size) / sum(legs)) AS mean_size",
    )


def _standardise_features(features: DataFrame) -> tuple[DataFrame, bool]:
    """Scale features to zero mean and unit variance, setting constant features to 0.

    Return the scaled features and whether any feature is non-constant.
    """
    stats_exprs = ", ".join(
        f"'{name}', array(avg({name}), stddev_pop({name}))" for name in _FEATURES
    )
    materialized, stats = materialize_measured(
        features, "traits", f"map({stats_exprs})"
    )
    z_score_exprs = {
        name: f"({name} - {literal(mean)}) / {literal(stddev)}"
        for name, (mean, stddev) in stats.items()
        if stddev and stddev > _STDDEV_EPSILON
    }
    scaled_columns = (
        f"{z_score_exprs.get(name, '0D')} AS {name}" for name in _FEATURES
    )
    return materialized.selectExpr("account_rk", "leg_count", *scaled_columns), bool(
        z_score_exprs
    )


def _fit_best_centroids(
    features: DataFrame, num_segments: int, num_runs: int
) -> list[list[float]]:
    arrays = features.selectExpr(f"array({', '.join(_FEATURES)}) AS traits")
    with cached(arrays.select(array_to_vector("traits").alias("features"))) as vectors:
        fit_tasks = (
            partial(
                KMeans(
                    k=num_segments, seed=seed, initSteps=4, maxIter=100, tol=0.02
                ).fit,
                vectors,
            )
            for seed in range(num_runs)
        )
        models = run_in_parallel(features.sparkSession, *fit_tasks)
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return sorted(centroid.tolist() for centroid in best_model.clusterCenters())


def _squared_distance_expr(centroid: Iterable[str]) -> str:
    return " + ".join(
        f"pow({name} - {coordinate}, 2)"
        for name, coordinate in zip(_FEATURES, centroid)
    )
