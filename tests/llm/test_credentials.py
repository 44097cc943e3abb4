"""All credentials here are made up for the tests."""

import random
import re
import string

from odd_documents import words

from strata.llm import credentials

SCHEMA = "doc_id long, text string, spans string, runs long"


def test_known_forms_match_the_patterns_one_by_one(spark):
    parts = ["token=abc", "token=token: abcdefgh", "API_KEY = 'xyz-123'", "pass word: no", "Secret:\"a.b=c\"", "AKIAAKIA" + "Q" * 12, "AKIA" + "B" * 15,
             "é" * 3, "deadbeef" * 3, "x" + "0a" * 12 + "g", "f" * 23, "apikey:" + "1" * 30, "paſſwd=longer", "\n", " ", "password  =\tx"]
    rng = random.Random(5)
    texts = [None, "", *("".join(rng.choices(parts, k=9)) for _ in range(200))]
    forms = {"assign": (credentials.KNOWN["assign"][0], 2, 6), "access": ("AKIA[A-Z0-9]+", 0, 20), "hex": ("[0-9a-f]+", 0, 24)}
    table = spark.createDataFrame([(i, t, "own", 1) for i, t in enumerate(texts)], SCHEMA).repartition(3)
    for row in credentials.find_credentials(table, "doc_id").collect():
        expected = [(m.start(), i, m.end(), kind) for i, (kind, (pattern, group, least)) in enumerate(forms.items())
                    for m in re.finditer(pattern, texts[row.doc_id] or "") if len(m.group(group)) >= least]
        assert [(s.start, s.end, s.kind) for s in row.spans if s.kind != "random"] == [(a, b, k) for a, _, b, k in sorted(expected)]


def test_random_strings_are_told_from_ordinary_ones(spark):
    rng = random.Random(7)
    sets = [string.ascii_letters + string.digits + "+/", string.ascii_lowercase + string.digits, string.digits + "ABCDEF"]
    keys = {i: "".join(rng.choices(sets[i % 3], k=rng.choice([32, 40, 64]))) for i in range(60)}
    texts = [f"é {words(i, 150)} {keys[i]} {words(i + 900, 100)}" if i in keys else
             f"{words(i, 150)} {words(i, 6).replace(' ', '').replace('é', '')} {words(i, 5).replace(' ', '-')} {'=-' * 20} {4 * str(10**9 + i)} {'xy12' * 9}"
             for i in range(600)]
    table = spark.createDataFrame([(i, t, None, 1) for i, t in enumerate(texts)], SCHEMA)
    found = [(r.doc_id, texts[r.doc_id][s.start: s.end]) for r in credentials.find_credentials(table, "doc_id").collect()
             for s in r.spans if s.kind == "random"]
    right = sum(keys.get(i) == text for i, text in found)
    assert right >= 57 and len(found) - right <= 3


def test_odd_rows(spark):
    table = spark.createDataFrame([(None, "token=abcdef", None, None), (3, None, None, None), (3, None, None, None)], SCHEMA)
    assert sorted(((r.doc_id, len(r.spans)) for r in credentials.find_credentials(table, "doc_id").collect()), key=str) == [(3, 0), (3, 0), (None, 1)]
    assert credentials.find_credentials(table.where("doc_id > 9"), "doc_id").count() == 0
