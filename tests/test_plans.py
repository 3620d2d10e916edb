"""Physical plans: no job pairs every row with every other row."""

import pytest

from aviary.__main__ import jobs


@pytest.mark.parametrize("name", ["top_keypoints", "detect_keypoints", "describe_keypoints", "keypoint_features", "gaussian_blur", "resize_nearest", "resize_seam_carve", "to_grayscale", "pixel_features", "resize_to_fit"])
def test_pictures_go_through_python_once(spark, sf001, name):
    """Leaving out files that don't decode is no reason to decode all files twice."""
    plan = jobs()[name](spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("EvalPython") == 1, plan
