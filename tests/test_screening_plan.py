"""Zone features are correlated with prices without exploding to one row per price-feature pair."""

from hourcast.plans.analysis.correlations import covariate_screening
from tests.compare import assert_matches_sql
from tests.plans import get_plan_text


def test_screening_does_not_explode_price_feature_pairs(spark, odd_dir):
    scores_df = covariate_screening(spark, odd_dir)
    assert "regr_sxy" not in get_plan_text(
        scores_df
    ) and "FullOuter" not in get_plan_text(scores_df)
    assert assert_matches_sql(scores_df, "covariate_screening", odd_dir)
