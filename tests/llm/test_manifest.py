from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from strata.llm import manifest

SCHEMA = "part string, id long, leaf string, received string, size string"


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def levels(nodes: list[str]) -> list[list[str]]:
    out = [nodes]
    while len(out[-1]) > 1:
        out.append([digest("".join(out[-1][i: i + 8])) for i in range(0, len(out[-1]), 8)])
    return out


def beside(tree: list[list[str]], i: int) -> list[str]:
    out = []
    for nodes in tree[:-1]:
        first = i // 8 * 8
        out += ["".join(nodes[first:i]), "".join(nodes[i + 1: first + 8])]
        i //= 8
    return out


def by_hand(rows: list[tuple]) -> list[tuple]:
    """The same manifest, one group after the other, as (id, leaf, subroot, root, proof)."""
    groups: dict = {}
    for row in sorted(rows, key=lambda r: (r[0] is not None, (r[0] or "").encode(), r[1] is not None, r[1] or 0, r[2])):
        groups.setdefault(row[0], []).append(row)
    trees = [levels([r[2] for r in group]) for group in groups.values()]
    top = levels([t[-1][0] for t in trees])
    return [(r[1], r[2], t[-1][0], top[-1][0], beside(t, i) + beside(top, g))
            for g, (t, group) in enumerate(zip(trees, groups.values(), strict=True)) for i, r in enumerate(group)]


@pytest.mark.parametrize("height", [1, 2, 4])
def test_every_proof_matches_one_built_by_hand(spark, height):
    sizes = {None: 3, "": 1, "de": 70, "en": 64, "zß": 65, "é": 9, **{f"x{i}": 1 + i % 3 for i in range(12)}}
    rows = [(g, i * 7 % 101 if i else None, digest(f"{g}{i}"), digest(f"{g}{i}" if i % 3 else "other"), "own") for g, n in sizes.items() for i in range(n)]
    rows += rows[10:13]  # repeated rows are leaves of their own
    table = spark.createDataFrame(rows, SCHEMA).repartition(5)
    out = manifest.prove_records(table, "part", "id", "leaf", "received", with_proofs=True, height=height).collect()
    assert sorted(((r.key, r.leaf, r.subroot, r.root, r.proof) for r in out), key=str) == sorted(by_hand(rows), key=str)
    received = {r[2]: r[3] for r in rows}
    for r in out:
        assert r.proof_sha256 == digest("".join(r.proof)) and r.folded_root == manifest.fold(received[r.leaf], r.proof)
        assert (r.folded_root == r.root) == (received[r.leaf] == r.leaf)


def test_a_single_record_and_none(spark):
    one = spark.createDataFrame([(None, None, digest("a"), digest("a"), None)], SCHEMA)
    row = manifest.prove_records(one, "part", "id", "leaf", "received").first()
    assert row.root == row.subroot == row.leaf == row.folded_root and row.proof_sha256 == digest("") and row.key is None
    assert manifest.prove_records(one.where("id > 0"), "part", "id", "leaf", "received").count() == 0


def test_record_hashes_tell_null_from_text(spark):
    table = spark.createDataFrame([(1, "é"), (1, None), (1, "-"), (None, "")], "a long, b string")
    found = [r[0] for r in table.select(manifest.record_hash(F.col("a"), F.col("b"))).collect()]
    assert found == [digest(t) for t in ("1:12:é", "1:1-", "1:11:-", "-0:")]
