import os

import pytest

from tests.compare import check_against_sql
from wardline.plans import department, patients
from wardline.sources.sinks import read_table
from wardline.session import output_path


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_unified_patients_match_reference_sql(spark, folder):
    source = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    check_against_sql(patients.unify_patients_job(spark, source), patients.UNIFY_PATIENTS_SQL, source)
    review = read_table(spark, output_path(spark, source, "patient_conflicts"))
    assert review.count() > review.select("patient_id").distinct().count() > 0


def test_monthly_strain_matches_reference_sql(spark, odd_dir):
    check_against_sql(department.department_monthly_strain_job(spark, odd_dir), department.DEPARTMENT_MONTHLY_STRAIN_SQL, odd_dir)
