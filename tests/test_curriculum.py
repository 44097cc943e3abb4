"""Queries on what plans teach, on documents made up for the test and by laws on the real tables."""

import datetime
import json

from strata import jobs
from strata.plans import documents, marts, staging
from strata.plans.landed import LIST_RESPONSES

RUN = datetime.date(2024, 1, 1)
NOON = datetime.datetime(2024, 1, 1, 12)


def course(item, title="t"):
    return {"id": item, "discipline_code": "7", "title": title}


def change_block(semesters, **lists):
    return {"id": 1, "change_type": "Required", "credit_units": "3, 0", "semester_start": semesters, **lists}


PLAN = {
    "id": 500,
    "academic_plan_in_field_of_study": [
        {"id": 1, "title": " a ", "field_of_study": [{"id": 5}, {"id": 6}], "editors": [{"id": 8}, {}], "structural_unit": {"id": "3"}},
        {"title": "without id"}, None, {"id": "4", "field_of_study": []}],
    "discipline_blocks_in_academic_plan": [None, {"id": 20, "name": "B", "modules_in_discipline_block": [
        {"id": 30, "name": "outer", "change_blocks_of_work_programs_in_modules": [None, change_block([2, "1"], work_program=[None, course(1)])],
         "childs": [{"id": 31, "name": "inner", "change_blocks_of_work_programs_in_modules": [
             change_block([3], work_program=[course(2)], practice=[course(9)], gia=[]), change_block(None, gia=[course(None)])]}]}]}],
}


def chosen(spark):
    return spark.createDataFrame([(RUN, 50, NOON, json.dumps(PLAN)), (RUN, 51, NOON, "{}")],
                                 "snapshot_date date, plan_id long, fetched_at timestamp, document string")


def test_curriculum_lists_every_item_in_its_place(spark):
    got = {(r.plan_id, r.kind, tuple(r.position), r.block_id, r.block_name, r.module_id, r.module_name, r.change_type,
            r.semester_start and tuple(r.semester_start), r.credit_units, r.item_id, r.discipline_code, r.title)
           for r in documents.plan_curriculum(chosen(spark)).collect()}
    inner = (20, "B", 31, "inner", "Required")
    assert got == {(50, "course", (1, 0, 1, 1), 20, "B", 30, "outer", "Required", (2, 1), "3, 0", 1, 7, "t"),
                   (50, "course", (1, 0, 0, 0, 0), *inner, (3,), "3, 0", 2, 7, "t"),
                   (50, "practice", (1, 0, 0, 0, 0), *inner, (3,), "3, 0", 9, 7, "t"),
                   (50, "gia", (1, 0, 0, 1, 0), *inner, None, "3, 0", None, 7, "t")}


def test_every_implementation_keeps_its_place(spark):
    rows = documents.extract_all_implementations(documents.plan_rows(chosen(spark))).collect()
    assert sorted((r.plan_id, r.position, r.id, r.title, r.field_of_study_id, r.editors_id, r.structural_unit_id) for r in rows) == [
        (500, 0, 1, " a ", [5, 6], None, 3), (500, 3, 4, None, None, None, None)]


def test_curriculum_covers_the_entity_tables(spark, data_root):
    folder = str(data_root / "sf0.01")
    items = {(r.kind, r.item_id) for r in jobs.plan_curriculum(spark, folder).select("kind", "item_id").distinct().collect()}
    for kind, extract in (("course", jobs.extract_work_programs), ("practice", jobs.extract_practice), ("gia", jobs.extract_gia)):
        assert {(kind, r.id) for r in extract(spark, folder).select("id").collect()} <= items
    first = jobs.extract_all_implementations(spark, folder).where("position = 0").select("id").distinct()
    assert {r.id for r in first.collect()} == {r.id for r in jobs.extract_implementations(spark, folder).collect()}


def test_prerequisites_count_when_another_course_teaches_them_earlier(spark):
    def items(*ids):
        return json.dumps([{"item": {"id": i}, "masterylevel": 1} for i in ids])

    taught = [(1, "course", c, s) for c, s in ((10, [3, 1]), (11, [2]), (12, [4]), (13, None))]
    curriculum = spark.createDataFrame([*taught, (2, "course", 11, [5]), (1, "gia", 14, [1])],
                                       "plan_id long, kind string, item_id long, semester_start array<int>")
    markup = spark.createDataFrame(
        [(10, items(7), items(7, 7)), (11, items(7, 8, None), items(8)), (12, items(8), "oops"), (13, items(7), items(9)), (14, None, items(9))],
        "id long, prerequisites string, outcomes string")
    got = marts.prerequisite_coverage(curriculum, markup).collect()
    assert sorted(map(tuple, got), key=str) == sorted([
        (1, 10, 7, 1, None, False), (1, 11, 7, 2, 1, True), (1, 11, 8, 2, None, False), (1, 12, 8, 4, 2, True),
        (2, 11, 7, 5, None, False), (2, 11, 8, 5, None, False)], key=str)


def test_work_programs_keep_arrays_as_compact_text(spark):
    body = ('{"count": 9, "results": [{"id": "1", "wp_in_academic_plan": [ {"title": "Ж \\u0416", "id": "2", "x": null} ], '
            '"academic_plan_in_field_of_study": []}, {"id": 3, "wp_in_academic_plan": null}]}')
    rows = [(1, "academic_plan", 1, 200, NOON, body), (2, "academic_plan", 2, 200, NOON, body[:60]), (3, "practice", 1, 200, NOON, body),
            (4, "academic_plan", 3, 500, NOON, body), (5, "academic_plan", 4, 200, NOON, None)]
    got = staging.stage_work_programs(spark.createDataFrame(rows, LIST_RESPONSES)).collect()
    assert sorted(map(tuple, got)) == [(1, "[]", '[{"title":"Ж Ж","id":"2","x":null}]', NOON), (3, None, None, NOON)]


def test_practices_are_staged_as_text(spark):
    body = '{"results": [{"id": 4, "year": 2021, "editors": [{"id":1}], "title": null, "more": 1}, {"id": "5"}]}'
    rows = [(1, "practice", 1, 200, NOON, body), (2, "practice", 2, 200, NOON, body[:-3]), (3, "academic_plan", 1, 200, NOON, body)]
    got = staging.stage_practice(spark.createDataFrame(rows, LIST_RESPONSES))
    assert got.columns == staging.PRACTICE_FIELDS
    assert sorted((r.id, r.year, r.editors, r.title) for r in got.collect()) == [(4, "2021", '[{"id":1}]', None), (5, None, None, None)]


def test_office_report_keeps_plans_and_courses_without_details(spark):
    plans = spark.createDataFrame([(1, "P", 2022), (2, "Q", 2022), (3, "R", 2021)], "id long, edu_program_name string, selection_year int")
    pairs = spark.createDataFrame([(10, 1), (11, 1), (10, 3)], "wp_id long, up_id long")
    courses = spark.createDataFrame([(10, "77", "C", 5, "s", "d")],
                                    "id long, discipline_code string, wp_title string, unit_id long, wp_status string, wp_description string")
    editors = spark.createDataFrame([(10, 1), (10, 1), (10, None)], "wp_id long, editor_id long")
    units = spark.createDataFrame([(5, "U", None)], "id long, title string, work_programs string")
    markup = spark.createDataFrame([(77, 2, 0)], "discipline_code long, prerequisites_cnt int, outcomes_cnt int")
    got = marts.mart_office_report(plans, pairs, courses, units, editors, markup, link_prefix="/x/").collect()
    assert sorted(map(tuple, got), key=str) == sorted([
        (1, "P", "77", "C", "U", "s", 1, 2, 0, 2, "/x/10"), (1, "P", None, None, None, None, 0, None, None, 0, "/x/11"),
        (2, "Q", None, None, None, None, 0, None, None, 0, None)], key=str)
