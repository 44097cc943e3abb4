"""Marts whose joins repeat rows."""

from collections import Counter

from strata.plans import marts


def test_repeats_of_tools_are_made_after_all_joins(spark, capsys):
    made = spark.createDataFrame
    parts = {
        "plans": made([(1, "Physics", 2022, 7, 1), (2, "Empty", 2022, None, 1)], "id long, edu_program_name string, selection_year int, unit_id long, level_id long"),
        "levels": made([(1, "специалитет")], "id long, level_name string"),
        "pairs": made([(10, 1), (11, 1)], "wp_id long, up_id long"),
        "courses": made([(10, "500", "Optics", 7, "в работе"), (11, "501", "Waves", 8, "архив")],
                        "id long, discipline_code string, wp_title string, unit_id long, wp_status string"),
        "unit_courses": made([(7, "Faculty")], "id long, title string"),
        "course_editors": made([(10, 1), (10, 2), (10, None)], "wp_id long, editor_id long"),
        "markup": made([(i, 500) for i in range(1500)] + [(9999, None)], "id long, discipline_code long"),
        "tools": made([(1, 10, "test"), (2, 10, "essay")], "id long, wp_id long, type string"),
    }
    mart = marts.mart_evaluation_tools(**parts)
    optics = (1, "Physics", "специалитет", 2022, "Faculty", "500", "Optics", "Faculty", "в работе")
    waves = (1, "Physics", "специалитет", 2022, "Faculty", "501", "Waves", None, "архив", None, None)
    empty = (2, "Empty", "специалитет", 2022, *[None] * 7)
    # 3 editors and 1500 rows of markup repeat each tool
    want = {(*optics, "test", 1): 4500, (*optics, "essay", 2): 4500, waves: 1, empty: 1}
    assert Counter(tuple(r) for r in mart.collect()) == want
    assert Counter(tuple(r) for r in marts.mart_evaluation_tools(**parts, distinct=True).collect()) == dict.fromkeys(want, 1)
    capsys.readouterr()
    mart.explain()
    last_steps = capsys.readouterr().out.split("Exchange")[0]
    assert "explode(array_repeat" in last_steps and "Join" not in last_steps


def test_markup_with_equal_counts_is_joined_once(spark, capsys):
    import re

    made = spark.createDataFrame
    report = marts.mart_office_report(
        plans=made([(1, "Physics", 2022)], "id long, edu_program_name string, selection_year int"),
        pairs=made([(10, 1), (11, 1)], "wp_id long, up_id long"),
        courses=made([(10, "500", "Optics", 7, "в работе", "text"), (11, "501", "Waves", 8, "архив", None)],
                     "id long, discipline_code string, wp_title string, unit_id long, wp_status string, wp_description string"),
        unit_courses=made([(7, "Faculty")], "id long, title string"),
        course_editors=made([(10, 1), (10, 2), (10, None), (11, 1)], "wp_id long, editor_id long"),
        markup=made([(500, 1, 2)] * 300 + [(500, 0, 2)], "discipline_code long, prerequisites_cnt int, outcomes_cnt int"))
    got = {(r.wp_title, r.prerequisites_cnt, r.outcomes_cnt): r.number_of_editors for r in report.collect()}
    assert got == {("Optics", 1, 2): 600, ("Optics", 0, 2): 2, ("Waves", None, None): 1}
    capsys.readouterr()
    report.explain()
    assert re.search(r"keys=\[\w+#\d+, prerequisites_cnt#\d+, outcomes_cnt#\d+\]", capsys.readouterr().out)
