"""Model-input and metric queries agree with their reference SQL on the small and the odd tables."""

import pytest

from tests.compare import check_against_sql
from wardline.plans import model_inputs

NAMES = ["train_test_split", "standard_scale", "dummy_encode_location", "balanced_weights",
         "classification_report", "roc_auc", "regression_metrics"]


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_model_input_matches_reference_sql(spark, request, which, name):
    source = request.getfixturevalue(which)
    job = getattr(model_inputs, f"{name}_job")
    sql = getattr(model_inputs, f"{name.upper()}_SQL")
    check_against_sql(job(spark, source), sql, source)
