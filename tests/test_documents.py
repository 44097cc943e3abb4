"""The document shredder against a plain-Python walk of the same documents."""

import json

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from comparing import bag
from strata import jobs
from strata.plans.documents import Shredder, latest_valid_documents, module_tree_paths

RUN = "2023-11-21"


def as_long(v):
    if v is None or isinstance(v, bool):
        return None
    s = str(v).strip()
    digits = s[1:] if s[:1] in "+-" else s
    return int(s) if digits.isdigit() else None


def ids(items):
    if not isinstance(items, list) or not items:
        return None
    out = [as_long(x.get("id")) if isinstance(x, dict) else None for x in items]
    return None if any(i is None for i in out) else out


def chosen_documents(folder):
    t = pq.read_table(f"{folder}/plan_documents.parquet").to_pylist()
    best = {}
    for r in t:
        if str(r["snapshot_date"]) != RUN or r["http_status"] != 200 or r["document"] is None:
            continue
        try:
            doc = json.loads(r["document"])
        except ValueError:
            continue
        if not isinstance(doc, dict):
            continue
        key = r["plan_id"]
        cand = (r["fetched_at"], r["document"])
        if key not in best or cand > best[key][0]:
            best[key] = (cand, doc)
    return {k: v[1] for k, v in best.items()}


def first_by(rows):
    """rows: (order, id, value); keeps the first value per id."""
    out = {}
    for order, key, value in sorted(rows, key=lambda r: r[0]):
        if key is not None and key not in out:
            out[key] = value
    return out


def brute_force(docs):
    plans = first_by([((pid,), as_long(d.get("id")), d) for pid, d in docs.items()])
    block_rows = []
    for pid, d in sorted(docs.items()):
        if as_long(d.get("id")) is None or plans[as_long(d.get("id"))] is not d:
            continue
        for bpos, b in enumerate(d.get("discipline_blocks_in_academic_plan") or []):
            if isinstance(b, dict):
                block_rows.append(((pid, bpos), as_long(b.get("id")), (pid, bpos, b)))
    blocks = first_by(block_rows)
    module_rows = []
    frontier = []
    for bid, (pid, bpos, b) in blocks.items():
        for mpos, m in enumerate(b.get("modules_in_discipline_block") or []):
            if isinstance(m, dict):
                frontier.append((0, pid, (bpos, mpos), m))
    while frontier:
        nxt = []
        for depth, pid, path, m in frontier:
            module_rows.append(((depth, pid) + path, as_long(m.get("id")), (path, m)))
            for cpos, c in enumerate(m.get("childs") or []):
                if isinstance(c, dict):
                    nxt.append((depth + 1, pid, path + (cpos,), c))
        frontier = nxt
    modules = first_by(module_rows)
    return plans, blocks, modules, module_rows


@pytest.fixture(scope="module")
def shredded(spark, data_root):
    folder = data_root / "sf0.01"
    chosen = latest_valid_documents(jobs.Landed(spark, str(folder)).plan_documents, [RUN])
    return folder, Shredder(chosen)


def test_plans_blocks_modules_match_brute_force(shredded):
    folder, sh = shredded
    plans, blocks, modules, _ = brute_force(chosen_documents(folder))
    got_plans = {r.id: r for r in sh.table("academic_plans").collect()}
    assert set(got_plans) == set(plans)
    for pid, d in plans.items():
        assert got_plans[pid].discipline_blocks_in_academic_plan_id == ids(d.get("discipline_blocks_in_academic_plan"))
        assert got_plans[pid].year == as_long(d.get("year"))
    got_blocks = {r.id: r for r in sh.table("blocks").collect()}
    assert set(got_blocks) == set(blocks)
    for bid, (_, _, b) in blocks.items():
        assert got_blocks[bid].modules_in_discipline_block_id == ids(b.get("modules_in_discipline_block"))
        assert got_blocks[bid].name == b.get("name")
    got_modules = {r.id: r for r in sh.table("modules").collect()}
    assert set(got_modules) == set(modules)
    for mid, (_, m) in modules.items():
        row = got_modules[mid]
        assert (row.name, row.childs_id) == (m.get("name"), ids(m.get("childs")))
        assert row.change_blocks_of_work_programs_in_modules_id == ids(
            m.get("change_blocks_of_work_programs_in_modules"))


def test_change_blocks_and_courses_come_from_kept_modules(shredded):
    folder, sh = shredded
    _, _, modules, _ = brute_force(chosen_documents(folder))
    order = {}
    for mid, (path, m) in modules.items():
        order[mid] = path
    cb_rows, wp_rows = [], []
    kept = sorted(modules.items(), key=lambda kv: kv[0])
    module_order = {r.id: r for r in sh.modules.select("id", "_ord").collect()}
    for mid, (_, m) in kept:
        base = tuple(module_order[mid]["_ord"])
        for cpos, c in enumerate(m.get("change_blocks_of_work_programs_in_modules") or []):
            if isinstance(c, dict):
                cb_rows.append((base + (cpos,), as_long(c.get("id")), (base + (cpos,), c)))
    cbs = first_by(cb_rows)
    got_cbs = {r.id: r for r in sh.table("change_blocks_of_work_programs_in_modules").collect()}
    assert set(got_cbs) == set(cbs)
    for cid, (base, c) in cbs.items():
        assert got_cbs[cid].work_program_id == ids(c.get("work_program"))
        for wpos, w in enumerate(c.get("work_program") or []):
            if isinstance(w, dict):
                wp_rows.append((base + (wpos,), as_long(w.get("id")), w))
    wps = first_by(wp_rows)
    got_wps = {r.id: r for r in sh.table("work_programs").collect()}
    assert set(got_wps) == set(wps)
    for wid, w in wps.items():
        assert got_wps[wid].title == w.get("title")
        assert got_wps[wid].zuns_for_wp_id == ids(w.get("zuns_for_wp"))


def test_module_tree_paths_lists_every_occurrence(spark, data_root):
    folder = data_root / "sf0.01"
    docs = chosen_documents(folder)
    expected = []
    for pid, d in docs.items():
        for bpos, b in enumerate(d.get("discipline_blocks_in_academic_plan") or []):
            if not isinstance(b, dict):
                continue
            stack = [((bpos, mpos), m, 0, None, as_long(m.get("id")))
                     for mpos, m in enumerate(b.get("modules_in_discipline_block") or []) if isinstance(m, dict)]
            while stack:
                path, m, depth, parent, root = stack.pop()
                expected.append((pid, path, as_long(b.get("id")), as_long(m.get("id")), parent, root, depth))
                for cpos, c in enumerate(m.get("childs") or []):
                    if isinstance(c, dict):
                        stack.append((path + (cpos,), c, depth + 1, as_long(m.get("id")), root))
    got = jobs.module_tree_paths(spark, str(folder), RUN).collect()
    assert bag(got) == bag(expected)


def test_deep_tree_and_repeated_module(spark):
    # Made-up plan document: a chain of modules 14 levels deep, with module 5 repeated at depth 0 and depth 5.
    def chain(level):
        node = {"id": 100 + level, "name": f"m{level}", "childs": []}
        if level < 13:
            node["childs"] = [chain(level + 1)]
        return node

    deep = chain(0)
    doc = {"id": 1, "discipline_blocks_in_academic_plan": [
        {"id": 10, "modules_in_discipline_block": [deep, {"id": 105, "name": "shallow copy", "childs": []},
                                                   {"name": "no id"}]}]}
    df = spark.createDataFrame([("2023-11-21", 1, json.dumps(doc))], "d string, plan_id long, document string")
    chosen = df.select(F.to_date("d").alias("snapshot_date"), "plan_id", F.current_timestamp().alias("fetched_at"),
                       "document")
    sh = Shredder(chosen)
    mods = {r.id: r for r in sh.table("modules").collect()}
    assert set(mods) == {100 + i for i in range(14)}
    assert mods[105].name == "shallow copy"
    paths = module_tree_paths(chosen).collect()
    assert max(r.depth for r in paths) == 13 and len(paths) == 16
    assert sum(1 for r in paths if r.module_id is None) == 1


def kept_plans(docs):
    """Per document id, (plan_id, document) of the first plan_id."""
    return first_by([((pid,), as_long(d.get("id")), (pid, d)) for pid, d in docs.items()])


def test_implementation_children_match_brute_force(shredded):
    folder, sh = shredded
    plans = kept_plans(chosen_documents(folder))
    impl_rows, ed_rows, fos_rows, unit_rows = [], [], [], []
    for _, (pid, d) in plans.items():
        impls = d.get("academic_plan_in_field_of_study") or []
        if not impls or not isinstance(impls[0], dict):
            continue
        imp = impls[0]
        fields = imp.get("field_of_study") or [None]
        for f in fields:
            impl_rows.append((as_long(imp.get("id")), as_long(f.get("id")) if isinstance(f, dict) else None,
                              ids(imp.get("editors")),
                              as_long((imp.get("structural_unit") or {}).get("id"))))
        for pos, e in enumerate(imp.get("editors") or []):
            if isinstance(e, dict):
                ed_rows.append(((pid, pos), as_long(e.get("id")), e.get("username")))
        for pos, f in enumerate(imp.get("field_of_study") or []):
            if isinstance(f, dict):
                fos_rows.append(((pid, pos), as_long(f.get("id")), f.get("title")))
        u = imp.get("structural_unit")
        if isinstance(u, dict):
            unit_rows.append(((pid,), as_long(u.get("id")), u.get("title")))
    got = sh.table("academic_plans_in_field_of_study").select(
        "id", "field_of_study_id", "editors_id", "structural_unit_id").collect()
    assert bag(got) == bag(impl_rows)
    assert {r.id: r.username for r in sh.table("editors").collect()} == first_by(ed_rows)
    assert {r.id: r.title for r in sh.table("fields_of_study").collect()} == first_by(fos_rows)
    assert {r.id: r.title for r in sh.table("structural_units").collect()} == first_by(unit_rows)


def test_exam_internship_and_knowledge_tables_match_brute_force(shredded):
    folder, sh = shredded
    cb_order = {r.id: tuple(r["_ord"]) for r in sh.change_blocks.select("id", "_ord").collect()}
    cb_docs = {}
    _, _, modules, _ = brute_force(chosen_documents(folder))
    module_order = {r.id: tuple(r["_ord"]) for r in sh.modules.select("id", "_ord").collect()}
    for mid, (_, m) in modules.items():
        for cpos, c in enumerate(m.get("change_blocks_of_work_programs_in_modules") or []):
            if isinstance(c, dict) and as_long(c.get("id")) in cb_order:
                key = as_long(c.get("id"))
                if cb_order[key] == module_order[mid] + (cpos,):
                    cb_docs[key] = c
    gia, practice, wps = [], [], []
    for cid, c in cb_docs.items():
        base = cb_order[cid]
        for pos, g in enumerate(c.get("gia") or []):
            if isinstance(g, dict):
                gia.append((base + (pos,), as_long(g.get("id")), g.get("title")))
        for pos, p in enumerate(c.get("practice") or []):
            if isinstance(p, dict):
                practice.append((base + (pos,), as_long(p.get("id")), p.get("title")))
        for pos, w in enumerate(c.get("work_program") or []):
            if isinstance(w, dict):
                wps.append((base + (pos,), as_long(w.get("id")), (base + (pos,), w)))
    assert {r.id: r.title for r in sh.table("gia").collect()} == first_by(gia)
    assert {r.id: r.title for r in sh.table("practice").collect()} == first_by(practice)
    zfw = []
    for wid, (base, w) in first_by(wps).items():
        for pos, z in enumerate(w.get("zuns_for_wp") or []):
            if isinstance(z, dict):
                zfw.append((base + (pos,), as_long(z.get("id")), (base + (pos,), z)))
    kept_zfw = first_by(zfw)
    assert {r.id: r.zun_in_wp_id for r in sh.table("zuns_for_wp").collect()} == {
        k: ids(z.get("zun_in_wp")) for k, (_, z) in kept_zfw.items()}
    ziw = []
    for zid, (base, z) in kept_zfw.items():
        for pos, x in enumerate(z.get("zun_in_wp") or []):
            if isinstance(x, dict):
                ziw.append((base + (pos,), as_long(x.get("id")), as_long(x.get("masterylevel"))))
    assert {r.id: r.masterylevel for r in sh.table("zuns_in_wp").collect()} == first_by(ziw)
