"""Test that the generated code for feature assembly is small enough to be JIT-compiled."""

import re

from hourcast.config import ForecastSettings
from hourcast.plans.forecasts.design import DesignMatrix, build_recipe
from hourcast.sources.market import Market
from hourcast.workspace import Scratch
from tests.plans import get_plan_text


def test_generated_methods_stay_below_jit_size_limit(spark, odd_dir, configure):
    settings = ForecastSettings()
    config = build_recipe(settings)
    with Scratch(spark) as scratch:
        design = DesignMatrix.build(Market(spark, odd_dir), settings, scratch)
        samples_df = config.samples(design.observed, 2)
        configure("spark.sql.adaptive.enabled", False)
        generated_code = get_plan_text(
            config.inputs.labelled(samples_df, "first_fold"), "codegen"
        )
    assert max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", generated_code))) < 8000
