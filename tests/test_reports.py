"""Data reports over the real tables, checked against pandas computations of the same measures."""

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from strata import jobs
from strata.plans.documents import ENTITY_TABLES


def test_approx_distinct_within_five_percent(spark, data_root):
    folder = str(data_root / "sf0.1")
    exact = {r.column: r.unique_values_count for r in jobs.profile_columns(spark, folder).collect()}
    for r in jobs.approx_profile_columns(spark, folder).collect():
        assert abs(r.approx_unique_values - exact[r.column]) <= 0.05 * exact[r.column], r.column


def test_profile_columns_against_pandas(spark, data_root):
    folder = data_root / "sf0.01"
    pdf = pq.read_table(f"{folder}/assessment_tools.parquet").to_pandas()
    got = {r.column: r for r in jobs.profile_columns(spark, str(folder)).collect()}
    for col in pdf.columns:
        s = pdf[col]
        assert got[col]["count"] == len(s) and got[col].notnull == int(s.notna().sum()), col
        assert got[col].unique_values_count == s.astype(object).where(s.notna(), None).map(
            lambda v: None if v is None else str(v)).nunique(dropna=False), col


def test_stability_report_against_pandas(spark, data_root):
    folder = str(data_root / "sf0.01")
    runs = []
    for day in ("2023-09-05", "2023-09-19", "2023-10-03", "2023-10-24", "2023-11-07", "2023-11-21"):
        runs.append(jobs.extract_plans(spark, folder, day).withColumn("_run", F.lit(day)))
    allruns = runs[0]
    for r in runs[1:]:
        allruns = allruns.unionByName(r)
    pdf = allruns.withColumn("discipline_blocks_in_academic_plan_id",
                             F.to_json("discipline_blocks_in_academic_plan_id")).toPandas()
    expected = {}
    for col in pdf.columns:
        if col in ("id", "_run"):
            continue
        n = pdf.groupby("id")[col].nunique(dropna=True)
        total = int((n - 1).clip(lower=0).sum())
        if total > 0:
            expected[col] = total
    got = {r.field: r.changes for r in jobs.stability_report(spark, folder).collect()}
    assert got == expected


def test_duplicate_report_against_pandas(spark, data_root):
    folder = str(data_root / "sf0.01")
    got = {r.table_name: r.duplicate_rows for r in jobs.duplicate_report(spark, folder).collect()}
    assert len(got) == 10
    for name in ("academic_plans", "blocks", "editors"):
        pdf = jobs._shredder(spark, folder, jobs.LATEST_RUN).table(name).toPandas()
        cols = [c for c in pdf.columns if c != "id"]
        keyed = pdf[cols].astype(str)
        sizes = keyed.groupby(cols, dropna=False).size()
        assert got[name] == int(sizes[sizes > 1].sum()), name


def test_dictionary_metadata_survives_parquet(spark, data_root, tmp_path):
    from strata.plans import reports

    folder = str(data_root / "sf0.01")
    catalog = jobs.data_dictionary(spark, folder)
    assert catalog.select("table_name").distinct().count() == len(ENTITY_TABLES)
    assert catalog.where("description = ''").count() == 0
    blocks = reports.with_dictionary(jobs.extract_blocks(spark, folder), "blocks")
    blocks.write.parquet(str(tmp_path / "blocks"))
    meta = spark.read.parquet(str(tmp_path / "blocks")).schema["name"].metadata
    assert meta["table"] == "blocks" and meta["description"]


def test_clear_table_against_pandas(spark, data_root):
    folder = data_root / "odd"
    pdf = pq.read_table(f"{folder}/plan_descriptions.parquet").to_pandas()
    pdf = pdf.drop(columns=["disciplines_blocks", "fetched_at"]).replace("None", None)
    pdf = pdf.dropna(axis=1, how="all").dropna(axis=0, how="all")
    got = jobs.clear_table(spark, str(folder))
    assert got.columns == list(pdf.columns)
    assert got.count() == len(pdf)
