"""Each job against the DuckDB statement of what it returns, on the real tables and the odd copy."""

import pytest

from comparing import bag, duck_rows
from strata import jobs
from strata.plans import detail, documents, history, landing, marts, reports, staging

CASES = [
    (jobs.stage_course_lists, staging.STAGE_COURSE_LISTS_SQL),
    (jobs.stage_unit_courses, staging.STAGE_UNIT_COURSES_SQL),
    (jobs.stage_course_detail, staging.STAGE_COURSE_DETAIL_SQL),
    (jobs.stage_plan_detail, staging.STAGE_PLAN_DETAIL_SQL),
    (jobs.stage_plan_descriptions, staging.STAGE_PLAN_DESCRIPTIONS_SQL),
    (jobs.stage_plan_isu, staging.STAGE_PLAN_ISU_SQL),
    (jobs.stage_markup, staging.STAGE_MARKUP_SQL),
    (jobs.stage_assessment_tools, staging.STAGE_ASSESSMENT_TOOLS_SQL),
    (jobs.stage_courses_by_year, staging.STAGE_COURSES_BY_YEAR_SQL),
    (jobs.dim_editors, detail.DIM_EDITORS_SQL),
    (jobs.dim_units, detail.DIM_UNITS_SQL),
    (jobs.dim_states, detail.DIM_STATES_SQL),
    (jobs.dim_plans_scd, detail.DIM_PLANS_SCD_SQL),
    (jobs.dim_courses_scd, detail.DIM_COURSES_SCD_SQL),
    (jobs.bridge_plan_editor, detail.BRIDGE_PLAN_EDITOR_SQL),
    (jobs.bridge_course_plan, detail.BRIDGE_COURSE_PLAN_SQL),
    (jobs.dim_plan_descriptions, detail.DIM_PLAN_DESCRIPTIONS_SQL),
    (jobs.dim_course_markup, detail.DIM_COURSE_MARKUP_SQL),
    (jobs.mart_plan_editors, marts.MART_PLAN_EDITORS_SQL),
    (jobs.mart_course_plans, marts.MART_COURSE_PLANS_SQL),
    (jobs.mart_plan_status_counts, marts.MART_PLAN_STATUS_COUNTS_SQL),
    (jobs.mart_course_status, marts.MART_COURSE_STATUS_SQL),
    (jobs.mart_office_report, marts.MART_OFFICE_REPORT_SQL),
    (jobs.mart_online_courses, marts.MART_ONLINE_COURSES_SQL),
    (jobs.mart_evaluation_tools, marts.MART_EVALUATION_TOOLS_SQL),
    (jobs.mart_courses_by_year, marts.MART_COURSES_BY_YEAR_SQL),
    (jobs.audit_missing_markup, marts.AUDIT_MISSING_MARKUP_SQL),
    (jobs.worklist_missing_markup, marts.WORKLIST_MISSING_MARKUP_SQL),
    (jobs.worklist_markup_refresh, marts.WORKLIST_MARKUP_REFRESH_SQL),
    (jobs.worklist_active_plans, marts.WORKLIST_ACTIVE_PLANS_SQL),
    (jobs.worklist_isu_ids, marts.WORKLIST_ISU_IDS_SQL),
    (jobs.unmatched_keys, reports.UNMATCHED_KEYS_SQL),
    (jobs.land_plan_documents, landing.LAND_PLAN_DOCUMENTS_SQL),
    (jobs.extract_plans, history.EXTRACT_PLANS_SQL),
    (jobs.extract_blocks, documents.EXTRACT_BLOCKS_SQL),
    (jobs.extract_modules, documents.EXTRACT_MODULES_SQL),
    (jobs.module_tree_paths, documents.MODULE_TREE_PATHS_SQL),
    (jobs.extract_implementations, documents.EXTRACT_IMPLEMENTATIONS_SQL),
    (jobs.extract_editors, documents.EXTRACT_EDITORS_SQL),
    (jobs.extract_fields_of_study, documents.EXTRACT_FIELDS_OF_STUDY_SQL),
    (jobs.extract_structural_units, documents.EXTRACT_STRUCTURAL_UNITS_SQL),
    (jobs.extract_change_blocks, documents.EXTRACT_CHANGE_BLOCKS_SQL),
    (jobs.extract_work_programs, documents.EXTRACT_WORK_PROGRAMS_SQL),
    (jobs.extract_gia, documents.EXTRACT_GIA_SQL),
    (jobs.extract_practice, documents.EXTRACT_PRACTICE_SQL),
    (jobs.extract_zuns_for_wp, documents.EXTRACT_ZUNS_FOR_WP_SQL),
    (jobs.extract_zuns_in_wp, documents.EXTRACT_ZUNS_IN_WP_SQL),
    (jobs.scd_init_plans, history.SCD_INIT_PLANS_SQL),
    (jobs.scd_merge_plans, history.SCD_MERGE_PLANS_SQL),
    (jobs.scd_merge_plans_history_mode, history.SCD_MERGE_PLANS_HISTORY_MODE_SQL),
    (jobs.history_as_of, history.HISTORY_AS_OF_SQL),
    (jobs.scd_key_history, history.SCD_KEY_HISTORY_SQL),
    (jobs.snapshot_diff_plans, history.SNAPSHOT_DIFF_PLANS_SQL),
    (jobs.stability_report, history.STABILITY_REPORT_SQL),
    (jobs.shred_plan_documents, history.SHRED_PLAN_DOCUMENTS_SQL),
    (jobs.load_entity_folder, history.LOAD_ENTITY_FOLDER_SQL),
    (jobs.duplicate_report, reports.DUPLICATE_REPORT_SQL),
    (jobs.profile_columns, reports.PROFILE_COLUMNS_SQL),
    (jobs.profile_tables, reports.PROFILE_TABLES_SQL),
    (jobs.csv_export_roundtrip, jobs.CSV_EXPORT_ROUNDTRIP_SQL),
    (jobs.check_constraints, reports.CHECK_CONSTRAINTS_SQL),
    (jobs.completeness_matrix, reports.COMPLETENESS_MATRIX_SQL),
    (jobs.duplicate_course_details, reports.DUPLICATE_COURSE_DETAILS_SQL),
    (jobs.sample_course_details, reports.SAMPLE_COURSE_DETAILS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql_statement(spark, data_root, folder, job, sql):
    path = data_root / folder
    if not path.exists():
        pytest.skip(f"no {folder} tables")
    df = job(spark, str(path))
    cols, rows = duck_rows(path, sql)
    assert df.columns == cols
    assert bag(df.collect()) == bag(rows)
