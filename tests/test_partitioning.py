"""Results do not depend on how many partitions the shuffles use."""

import pytest

from comparing import bag
from strata import jobs


@pytest.mark.parametrize("job", [jobs.extract_modules, jobs.extract_work_programs, jobs.scd_merge_plans,
                                 jobs.dim_editors, jobs.mart_office_report, jobs.sample_course_details],
                         ids=lambda j: j.__name__)
def test_same_result_for_any_partition_count(spark, data_root, job):
    folder = str(data_root / "odd")
    results = []
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        for n in ("1", "16"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results.append(bag(job(spark, folder).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1]
