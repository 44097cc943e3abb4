"""Saved JSON files, flattening, pairing by position and reports on curricula. All documents here are made up for the tests."""

import datetime
import json
import os

from test_curriculum import NOON, RUN, chosen

from strata import jobs
from strata.operators import nested
from strata.plans import documents, staging
from strata.plans.landed import LIST_RESPONSES, Landed
from strata.sources import files


def test_saved_files_keep_the_order_and_form_of_their_entries(spark, tmp_path):
    os.makedirs(f"{tmp_path}/day=2024-01-02")
    with open(f"{tmp_path}/day=2024-01-02/a.json", "w", encoding="utf-8") as out:
        out.write('{ "20" : {"b" : null, "a" : [ ] , "t": "\\u0436 \\" x"},\n "3":{"n": 1.0, "m": {"z": [1, {}]}}, "100": {} }')
    rows = files.scan_json_documents(spark, str(tmp_path)).orderBy("position").collect()
    assert [(r.position, r.key, r.document, str(r.day)) for r in rows] == [
        (0, "20", '{"b":null,"a":[],"t":"ж \\" x"}', "2024-01-02"), (1, "3", '{"n":1.0,"m":{"z":[1,{}]}}', "2024-01-02"),
        (2, "100", "{}", "2024-01-02")]


def test_documents_written_to_files_come_back_in_key_order(spark, tmp_path):
    rows = [(k, json.dumps({"k": k}), k // 100) for k in (105, 7, 20, 100, 3)] + [(8, '{"a":\n1}', 0)]
    table = spark.createDataFrame(rows, "k long, d string, part long").repartition(3)
    files.sink_json_documents(table, f"{tmp_path}/x", "k", "d", ["part"])
    back = files.scan_json_documents(spark, f"{tmp_path}/x").orderBy("part", "position").collect()
    assert [(r.part, r.position, r.key) for r in back] == [(0, 0, "3"), (0, 1, "7"), (0, 2, "8"), (0, 3, "20"), (1, 0, "100"), (1, 1, "105")]
    assert back[2].document == '{"a":1}'
    names = spark.createDataFrame([('a "b" \\ ]', "{}")], "k string, d string")
    files.sink_json_documents(names, f"{tmp_path}/y", "k", "d")
    assert files.scan_json_documents(spark, f"{tmp_path}/y").first().key == 'a "b" \\ ]'


def test_saved_documents_are_the_landed_ones(spark, data_root):
    folder = str(data_root / "sf0.001")
    landed = {(r.snapshot_date, r.plan_id): json.loads(r.document) for r in jobs.land_plan_documents(spark, folder).collect()}
    rows = jobs.saved_documents(spark, folder).collect()
    assert len(rows) == len(landed) and all(json.loads(r.document) == landed[r.snapshot_date, r.plan_id] for r in rows)
    by_file = {}
    for r in sorted(rows, key=lambda r: r.position):
        by_file.setdefault((r.snapshot_date, r.file_no), []).append((r.position, r.plan_id))
    for (_, file_no), entries in by_file.items():
        assert [p for p, _ in entries] == list(range(len(entries))) and sorted(i for _, i in entries) == [i for _, i in entries]
        assert {i // 100 for _, i in entries} == {file_no}


def test_records_of_three_levels_become_columns(spark):
    table = spark.createDataFrame([(1, (2, (3, [4]), None), 9, 8), (5, None, 7, 6)],
                                  "a int, b struct<c:int,d:struct<e:int,f:array<int>>,`g h`:string>, `b.c` int, `B.C_2` int")
    out = nested.flatten_structs(table)
    assert out.columns == ["a", "b.c", "b.d.e", "b.d.f", "b.g h", "b.c_2", "B.C_2_2"]
    assert [tuple(r) for r in out.collect()] == [(1, 2, 3, [4], None, 9, 8), (5, None, None, None, None, 7, 6)]


def test_plan_details_show_every_field_the_service_sends(spark):
    sent = [[{"id": 1, "unit": {"id": 2, "more": {"x y": True}}, "list": [{"q": 1}]}, {"id": "7", "late": None}], [], None]
    table = spark.createDataFrame([(i, NOON, s and json.dumps(s)) for i, s in enumerate(sent)],
                                  "id long, fetched_at timestamp, academic_plan_in_field_of_study string")
    out = staging.flat_plan_details(table)
    assert set(out.columns) == {"plan_id", "fetched_at", *(f"implementation.{c}" for c in ("id", "unit.id", "unit.more.x y", "list", "late"))}
    rows = {r["implementation.id"]: r for r in out.collect()}
    assert set(rows) == {"1", "7"} and rows["1"]["implementation.unit.more.x y"] is True and rows["7"]["implementation.unit.id"] is None
    assert staging.flat_plan_details(table.where("id > 0")).count() == 0


def test_flat_plan_details_have_a_row_for_each_implementation(spark, data_root):
    details = Landed(spark, str(data_root / "sf0.001")).plan_details
    expected = sum(len(json.loads(r[0]) or []) for r in details.select("academic_plan_in_field_of_study").collect() if r[0])
    assert jobs.flat_plan_details(spark, str(data_root / "sf0.001")).count() == expected > 0


def test_practices_pair_units_and_tools_by_semester(spark):
    def response(number, hour, *items, endpoint="practice", status=200):
        return (number, endpoint, 1, status, datetime.datetime(2024, 1, 1, hour), json.dumps({"count": 1, "next": None, "results": items}))

    old = {"id": 1, "ze_v_sem": "9", "evaluation_tools_v_sem": []}
    rows = [response(1, 1, old), response(3, 2, old, {"id": 1, "ze_v_sem": "3, x,0", "evaluation_tools_v_sem": [[1, 2], None]}),
            response(2, 2, old), response(4, 1, {"id": 2, "evaluation_tools_v_sem": [None, [5]]}, {"id": 3, "ze_v_sem": " "}, {"ze_v_sem": "1"}),
            response(5, 3, old, endpoint="other"), response(6, 3, old, status=500)]
    out = staging.practice_semesters(spark.createDataFrame(rows, LIST_RESPONSES)).collect()
    assert sorted(tuple(r) for r in out) == [(1, 1, 3, [1, 2]), (1, 2, None, None), (1, 3, 0, None), (2, 1, None, None), (2, 2, None, [5])]


def test_semester_load_counts_a_course_where_it_starts(spark):
    def block(kind, semesters, *courses):
        return {"id": 1, "change_type": kind, "semester_start": semesters,
                "work_program": [{"id": i, "ze_v_sem": units} for i, units in courses]}

    module = {"id": 5, "change_blocks_of_work_programs_in_modules": [
        block("Required", [3], (1, "9, 9"), (2, " 2 ,x,1")), block("Optionally", ["2", 4], (1, "3,4"), (3, "5"), (4, None)),
        block("Required", [], (6, "7")), block("Required", [1], (None, "7"))]}
    plan = {"discipline_blocks_in_academic_plan": [{"id": 1, "modules_in_discipline_block": [module]}]}
    table = spark.createDataFrame([(RUN, 50, NOON, json.dumps(plan))], chosen(spark).schema)
    assert sorted(tuple(r) for r in documents.semester_load(table).collect()) == [
        (50, 2, 2, 0, 8), (50, 3, 2, 2, 4), (50, 4, 1, 0, 0), (50, 5, 1, 1, 0)]


def test_document_fields_count_every_path_and_type(spark):
    texts = ['{"a": 1, "b": [{"a": null}, {"a": "x"}, 2.5], "c": {}}', '{"a": true, "b": []}', "{}"]
    table = spark.createDataFrame([(RUN, i, t) for i, t in enumerate(texts)], "snapshot_date date, plan_id long, document string").repartition(2)
    assert {(tuple(r.path), r.type): (r.occurrences, r.documents) for r in documents.document_fields(table).collect()} == {
        (("a",), "number"): (1, 1), (("a",), "boolean"): (1, 1), (("b",), "array"): (2, 2), (("b", "[]"), "object"): (2, 1),
        (("b", "[]"), "number"): (1, 1), (("b", "[]", "a"), "null"): (1, 1), (("b", "[]", "a"), "string"): (1, 1), (("c",), "object"): (1, 1)}
    assert documents.document_fields(table.where("plan_id > 5")).count() == 0
