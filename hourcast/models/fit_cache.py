"""A persistent cache of fitted MLlib boosted-tree models, so jobs never repeat an identical fit.

Training a thousand trees of depth six takes six thousand passes over the samples, while
fingerprinting the samples takes one. An interrupted search therefore resumes with only the missing
fits, and studies that use the same model share one fit.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Callable
from functools import partial

from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_xor, count, monotonically_increasing_id, xxhash64

from hourcast.workspace import STAGED, Folder, Scratch

FIT_CACHE_SETTING = "spark.hourcast.fitCache"


def fit_cache_key(learner: GBTRegressor, samples: DataFrame) -> str:
    """Hash everything that determines the model: the Spark version, parameters and samples.

    Row position is included because MLlib samples rows by position to compute its bin edges.
    """
    columns = learner.getFeaturesCol(), learner.getLabelCol()
    hashes = samples.select(
        xxhash64(monotonically_increasing_id(), *columns).alias("mark")
    )
    fingerprint = hashes.agg(count("*"), bit_xor("mark")).first()
    params = {param.name: value for param, value in learner.extractParamMap().items()}
    payload = json.dumps(
        [samples.sparkSession.version, params, *fingerprint], sort_keys=True
    )
    return hashlib.sha256(payload.encode()).hexdigest()


def fit_once(
    learner: GBTRegressor,
    samples: DataFrame,
    from_blocks: Callable[[], GBTRegressionModel] | None = None,
) -> GBTRegressionModel:
    """Fit the learner, or load the cached model from the ``spark.hourcast.fitCache`` directory.

    Caching is disabled when that setting is unset. Models are saved to a staging directory and
    then moved into place, so an interrupted write never leaves a partial cache entry.

    ``from_blocks`` fits the model from binned samples instead. It samples different rows for its
    bin edges, so its result is cached under a separate key.
    """
    spark = samples.sparkSession
    fit = from_blocks or partial(learner.fit, samples)
    cache_path = spark.conf.get(FIT_CACHE_SETTING, None)
    if not cache_path:
        return fit()
    cache = Folder(spark, cache_path.rstrip("/"))
    key = fit_cache_key(learner, samples) + ("-blocks" if from_blocks else "")
    if cache.holds(key):
        return GBTRegressionModel.load(f"{cache.path}/{key}")
    model = fit()
    with Scratch(spark, f"{cache.path}/{STAGED}") as staging:
        model.save(f"{staging.path}/{key}")
        if not cache.holds(key):
            staging.move(key, f"{cache.path}/{key}")
    return model
