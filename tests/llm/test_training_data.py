"""Each operator against a brute-force version, an exact round trip or held-out rows."""

import hashlib
import math
import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from strata.llm import (
    curriculum,
    fingerprints,
    main_text,
    near_copies,
    ngram_model,
    packing,
    repeated_phrases,
    resample,
    toxicity,
    vector_file,
)
from strata.llm.jobs import tokenizer_file
from strata.llm.text import hash_words


def split(text: str | None) -> list[bytes]:
    return (text or "").encode().split()


def test_word_hashes_tell_words_apart():
    texts = ["the cat", None, "", "  The\tcat \n", "tac eht", "é x", "x" * 900]
    hashes, bounds = hash_words(pa.array(texts), fold=True)
    found = defaultdict(set)
    for t, a, b in zip(texts, bounds, bounds[1:], strict=False):
        own = split((t or "").lower())
        assert b - a == len(own)
        for w, h in zip(own, hashes[a:b].tolist(), strict=True):
            found[w].add(h)
    assert all(len(h) == 1 for h in found.values()) and len(set.union(*found.values())) == len(found)


def test_packing_places_every_token_once(docs, none, rows):
    from tokenizers import Tokenizer

    whole = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    limits = packing.Limits(tokens=256, segments=4, loss_tokens=256)
    out = packing.pack_documents(docs, tokenizer_file(), limits).collect()
    texts = {r[0]: np.array([*whole.encode(r[1] or "", add_special_tokens=False).ids, 1], "<u4") for r in rows}
    placed, sequences = Counter(), defaultdict(list)
    for r in out:
        ids = texts[r.doc_id]
        assert r.ids_crc32 == zlib.crc32(ids[r.start: r.start + r.length].tobytes()) and r.doc_tokens == len(ids)
        placed.update((r.doc_id, i) for i in range(r.start, r.start + r.length))
        sequences[r.sequence_id].append((r.offset, r.length))
    copies = Counter(r[0] for r in rows)
    assert placed == {(d, i): copies[d] for d, ids in texts.items() for i in range(len(ids))}
    for pieces in sequences.values():
        pieces.sort()
        assert [o for o, _ in pieces] == [sum(n for _, n in pieces[:i]) for i in range(len(pieces))]
        assert sum(n for _, n in pieces) <= 256
    assert packing.pack_documents(none, tokenizer_file()).count() == 0


def test_added_tokens_in_texts_keep_their_id():
    from tokenizers import Tokenizer

    whole = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    # Made up for the test: texts that hold the end mark at odd places.
    texts = ["a<|endoftext|>b", "<|endoftext|>", "one  <|endoftext|>  two <|endoftext|><|endoftext|>\n\nthree <|endoftext|> ",
             "plain <|endoftext| > text", "\u00a0 wide<|endoftext|>\u00a0 space", None]
    for some in (texts, texts[:4]):
        ids = [np.frombuffer(x, "<u4").tolist() for x in packing.WordwiseTokenizer(tokenizer_file()).encode(pa.array(some))]
        assert ids == [whole.encode(t or "", add_special_tokens=False).ids for t in some]
    assert ids[0] == [64, 50256, 65]


def test_packing_respects_all_limits():
    packer = packing.Packer(packing.Limits(tokens=100, segments=3, loss_tokens=40), 0)
    for i in range(60):
        packer.add(i, b"\0\0\0\0" * (5 + 7 * i % 90), prompt=i % 50)
    packer.finish()
    used = defaultdict(lambda: np.zeros(3, int))
    for _, _, length, _, _, sequence, _, loss in packer.rows:
        used[sequence] += (length, 1, loss)
    assert all((u <= (100, 3, 40)).all() for u in used.values())


def test_vector_search_equals_brute_force(spark):
    rng = np.random.default_rng(0)
    vectors = [(i, [float(x) for x in rng.normal(0, 0.2, 8).round(1)]) for i in range(300)]
    odd = [(300, None), (301, [1.0, None]), (302, [float("nan")] * 8), (303, [float("inf")] * 8), (304, [0.5, 0.5])]
    table = spark.createDataFrame([*vectors, *odd], "vec_id long, embedding array<float>")
    table = table.select("vec_id", vector_file.whole_components(table.embedding).alias("parts"))
    got = vector_file.top_inner_products(table, table.where("vec_id % 20 = 0"), k=7)
    whole = {i: np.floor(256 * np.array(v, np.float32).astype(float)).astype(int) for i, v in vectors}
    want = [(q, n + 1, i, -s) for q in range(0, 300, 20)
            for n, (s, i) in enumerate(sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:7])]
    assert sorted(map(tuple, got.collect())) == want


def test_mix_meets_targets_in_order(docs, none, rows):
    out = curriculum.plan_curriculum(docs).collect()
    assert Counter(r.doc_id for r in out) == Counter(r[0] for r in rows)
    assert [r.position for r in out if r.position is not None] == sorted(r.position for r in out if r.position is not None)
    sizes, taken, target = Counter(), Counter(), {}
    for r in out:
        assert 0 <= r.taken <= 2 * r.size
        sizes[r.source] += r.size
        taken[r.source] += r.taken
        target[r.source] = r.target
    total = sum(len(split(r[1])) for r in rows)
    assert sum(sizes.values()) == total and math.isclose(sum(target.values()), 1.5 * total)
    assert all(taken[s] == math.floor(target[s] + 1e-6) or abs(taken[s] - target[s]) < 1 for s in target)
    free = [(s, w) for s, w in (("a", 3), ("b", 1), ("c", 2), (None, 3)) if target[s] < 2 * sizes[s] - 1e-6]
    assert len({round(target[s] / w, 6) for s, w in free}) <= 1
    assert curriculum.plan_curriculum(none).count() == 0


def test_near_copies_equal_brute_force(docs, none, rows):
    sets = {}
    for doc_id, text, *_ in rows:
        w = [x.lower() for x in split(text)]
        sets[doc_id] = {tuple(w[i: i + 5]) for i in range(len(w) - 4)} or ({tuple(w)} if w else set())
    group = {i: i for i in sets}
    for _ in sets:
        for a, x in sets.items():
            for b, y in sets.items():
                if x and y and 100 * len(x & y) >= 85 * len(x | y):
                    group[a] = group[b] = min(group[a], group[b])
    got = near_copies.near_copy_groups(docs)
    assert set(map(tuple, got.collect())) == {(i, len(s), group[i], group[i] == i) for i, s in sets.items()}
    assert got.count() == len(rows)
    assert near_copies.near_copy_groups(none).count() == 0


def test_large_groups_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(near_copies, "MOST_TOGETHER", 16)
    members = spark.range(300).selectExpr("id % 2 as node", "id div 2 as doc_id").where("node = 0 or doc_id < 10")

    def neighbours(dealt):
        other = dealt.withColumnRenamed("doc_id", "b")
        return dealt.join(other, ["node", "part"]).where("doc_id = b + 1").selectExpr("doc_id as a", "b")

    links = near_copies.links_within(members, "node", neighbours)
    assert {(r.a, r.b) for r in links.collect()} == {(i + 1, i) for i in range(149)}


def test_similar_sets_meet_in_some_tree():
    rng, met = np.random.default_rng(3), 0
    for _ in range(200):
        shared = rng.integers(0, 2**63, 850, dtype=np.uint64)
        pair = [np.concatenate([shared, rng.integers(0, 2**63, 75, dtype=np.uint64)]) for _ in range(2)]
        nodes, own = near_copies.tree_nodes(np.stack([near_copies.sketch(s) for s in pair]), 0.85)
        met += bool(set(nodes[own == 0].tolist()) & set(nodes[own == 1].tolist()))
    assert met >= 196


def test_repeats_equal_brute_force(docs, none, rows):
    first = {}
    for doc_id, text, *_ in sorted(rows, key=lambda r: r[0]):
        w = split(text)
        for i in range(len(w) - 12):
            first.setdefault(tuple(w[i: i + 13]), doc_id)
    want = Counter()
    for doc_id, text, *_ in rows:
        w, gone = split(text), set()
        for i in range(len(w) - 12):
            if first[tuple(w[i: i + 13])] < doc_id:
                gone |= set(range(i, i + 13))
        want[doc_id, len(w), len(gone), b" ".join(x for i, x in enumerate(w) if i not in gone).decode()] += 1
    out = repeated_phrases.remove_repeats(docs)
    assert out.columns == [*docs.columns, "n_words", "n_removed"]
    kept = out.collect()
    assert Counter((r.doc_id, r.n_words, r.n_removed, b" ".join(split(r.text)).decode()) for r in kept) == want
    texts = {r[0]: r[1] for r in rows}
    assert all(r.text == texts[r.doc_id] for r in kept if not r.n_removed)
    assert repeated_phrases.remove_repeats(none).count() == 0


def test_fingerprints_follow_the_order_of_ids(docs, none, rows):
    order = sorted(((r[0], r[1] or "") for r in rows), key=lambda r: (-r[0], r[1]))
    want = []
    for i, (doc_id, text) in enumerate(order):
        cut, following = len(text) // 3, order[(i + 1) % len(order)][1]
        edited = text[: len(text) - cut] + following[:cut]
        want.append((doc_id, len(text), hashlib.sha256(edited.encode()).hexdigest()))
    out = fingerprints.fingerprint_edits(docs).collect()
    assert sorted((r.doc_id, r.n_chars, r.edited_sha256) for r in out) == sorted(want)
    prints, texts = defaultdict(set), {r[0]: r[1] or "" for r in rows}
    for r in out:
        prints[texts[r.doc_id]].add(r.fingerprint)
        assert 0 <= r.near_next <= 1 and (r.n_chars < 200 or r.near_edited > 0.4)
    assert all(len(p) == 1 for p in prints.values()) and len(set.union(*prints.values())) == len(prints)
    assert fingerprints.fingerprint_edits(none).count() == 0


def test_span_hashes_locate_common_extensions():
    a, b = fingerprints.PrefixHashes("say hello world again"), fingerprints.PrefixHashes("hello world, once")
    assert a.span(4, 11) == b.span(0, 11) != a.span(5, 11)
    assert (a.common_extension(4, b, 0), a.common_extension(0, b, 0), a.common_extension(4, a, 4)) == (11, 0, 17)


@pytest.mark.parametrize("order", [2, 3, 4])
def test_language_model_equals_brute_force(docs, none, rows, order):
    train = [r for r in rows if r[0] % 5]
    model = ngram_model.train(docs.where("doc_id % 5 != 0"), order)
    texts = [[*(w.lower() for w in split(r[1])), None] for r in train]
    count = Counter(w for t in texts for w in t)

    def grams(t):
        t = [*[0] * (order - 1), *t]
        return [tuple(t[i: i + order]) for i in range(len(t) - order + 1)]

    seen = {order: Counter(g for t in texts for g in grams(t))}
    for n in range(order - 1, 0, -1):
        seen[n] = Counter(g[1:] for g in seen[n + 1])
    after = {n: defaultdict(list) for n in seen}
    for n, found in seen.items():
        for g, k in found.items():
            after[n][g[:-1]].append(k)
    n, v = sum(count.values()), len(count)

    def chance(gram):
        if not gram:
            return 1 / (v + 1)
        d, next_to = model.discounts[len(gram) - 1], after[len(gram)][gram[:-1]]
        if not next_to:
            return chance(gram[1:])
        k = seen[len(gram)][gram]
        return (k - d[min(k, 3)]) / sum(next_to) + sum(d[min(k, 3)] for k in next_to) / sum(next_to) * chance(gram[1:])

    assert math.isclose(sum(chance((*[0] * (order - 1), w)) for w in [*count, "new"]), 1)
    got = {r.doc_id: r for r in ngram_model.score_texts(docs, model).collect()}
    for doc_id, text, *_ in [r for r in rows if len(r[1] or "") < 700]:
        t = [*(w.lower() for w in split(text)), None]
        r = got[doc_id]
        assert (r.n_tokens, r.n_known) == (len(t), sum(w in count for w in t))
        assert math.isclose(r.base_score, sum(math.log10((count[w] + 0.1) / (n + 0.1 * (v + 1))) for w in t), abs_tol=1e-9)
        assert math.isclose(r.score, sum(math.log10(chance(g)) for g in grams(t)), abs_tol=1e-9)
    empty = ngram_model.train(none, order)
    assert all(math.isfinite(r.score) for r in ngram_model.score_texts(docs, empty).collect())


def test_toxicity_is_learned_for_held_out_texts(spark, docs, none):
    from odd_documents import words

    # Insults made up for the test: the stem zorp with any ending.
    texts = [(i, words(i, 60) + (f" zorp{words(i, 1)} x zorp{words(-i, 1)}" if i % 4 == 0 else "")) for i in range(1000, 1400)]
    table = spark.createDataFrame(texts, "doc_id long, text string")
    labels = table.selectExpr("doc_id", "int(doc_id % 4 = 0) toxic")
    model = toxicity.fit_labelled(table, labels.where("doc_id < 1300"))
    scored = toxicity.score_documents(table, model, "doc_id").where("doc_id >= 1300").collect()
    assert np.mean([(r.toxicity >= 0.5) == (r.doc_id % 4 == 0) for r in scored]) > 0.97
    odd = toxicity.score_documents(docs, model, *docs.columns, result="score").collect()
    assert len(odd) == docs.count() and all(0 <= r.score <= 1 and r.toxicity == "own" for r in odd)
    assert toxicity.score_documents(none, toxicity.fit_labelled(none, labels.limit(0)), "doc_id").count() == 0


def test_clauses_weigh_by_aim_negation_and_report():
    weight = toxicity.Model().weight
    assert weight("You are an idiot.") > weight("An idiot.") > weight("Not an idiot.") > 0
    assert weight("He said: fine. An idiot.") == weight("An idiot.") > weight("Somebody said idiot.")
    assert weight("A fine day; you said so.") == weight("") == 0


PAGE = """<html><head><title>Site</title><style>p{}</style><script>var t="</p>";</script></head><body><header><p>Top, of, site</header>
<nav><ul><li><a href=/>Home</a></ul></nav><div class="cookie-notice"><p>We, use, cookies.</div><article><h1>Fish &amp; chips</h1>
<p>First,   block<br>goes&nbsp;on, here.<p><b>Second <i>one</i>.<ul><li>x<li>y</ul><form><p>Name</form></article>
<div id="sidebar"><p>More, and, more, links</div><section class="comments"><article><p>A reader, writes, much, here.</article></section>
<footer>&copy; us"""


def test_pages_keep_the_article_alone(spark):
    want = "Fish & chips First, block goes on, here. Second one. x y"
    pages = spark.createDataFrame([(1, "u", PAGE), (2, None, None), (3, "v", ""), (4, "w", "<p>Loose text"), (4, "w", "<nav>Menu")],
                                  "page_id long, url string, html string")
    got = sorted((r.page_id, r.text, r.n_chars) for r in main_text.extract_pages(pages).collect())
    assert got == [(1, want, len(want)), (2, "", 0), (3, "", 0), (4, "", 0), (4, "Loose text", 10)]


@pytest.mark.parametrize("holder", ['div class="content has-sidebar"', 'article class="post social"', 'main id="search-page"'])
def test_names_alone_do_not_hide_the_article(holder):
    body = "<p>The first block, which is long enough, goes on.</p><p>The second one, too, has some words.</p>"
    page = (f'<body><div class="menu"><p>Home, about</p></div><{holder}>{body}<div class="ad"><p>Buy, now</p></div></{holder.split()[0]}>'
            '<div class="comments"><article><p>A reader, writes.</p></article></div>')
    assert main_text.main_text(page) == "The first block, which is long enough, goes on. The second one, too, has some words."


def test_long_comments_beside_an_article_stay_out():
    page = "<article><p>A short, but whole, article.</p></article><div class=comments><p>Readers, write, more, than, the, author, did.</p></div>"
    assert main_text.main_text(page) == "A short, but whole, article."


def test_resampling_prefers_text_like_the_target(spark, docs, none):
    rows = [(i, "good plain words in a row " * 5 if i % 2 else "BAD!! WORDS!! HERE!! " * 5) for i in range(400)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    kept = resample.resample(table, table.where("doc_id % 2 = 1 and doc_id < 50"), 0.5).collect()
    assert len(kept) == 200 and np.mean([r.doc_id % 2 for r in kept]) > 0.95
    assert resample.resample(docs, docs, 1.0).count() == docs.count()
    assert resample.resample(none, docs, 0.5).count() == 0


@pytest.mark.parametrize("k", [1, 7, 500, 999, 1000])
def test_kth_largest_is_exact(spark, k):
    values = np.random.default_rng(1).lognormal(0, 4, 1000).tolist()
    table = spark.createDataFrame([(v,) for v in values], "v double")
    assert resample.kth_largest(table, "v", k) == (None if k == 1000 else sorted(values)[-k])


def test_counts_beyond_32_bits_are_kept(tmp_path):
    counts = np.array([1, 2**40, 2**33 + 1, 7])
    grams = np.array([3, 3, 9, 2**45])
    assert [c.tolist() for c in ngram_model.unpack(ngram_model.pack(grams, counts), 2)] == [grams.tolist(), counts.tolist()]
    files = ngram_model.SharedArrays(str(tmp_path))
    keys = np.sort(np.random.default_rng(0).integers(0, 2**64, 4, np.uint64))
    files.write_keys("some-0", keys)
    files.write_numbers("some-count-0", counts)
    found, values = files.find("some", keys[::-1].copy(), np.zeros(4, np.int64), "count")
    assert found.all() and values.tolist() == counts[::-1].tolist()


def test_a_model_may_have_more_files_than_a_process_may_open(tmp_path):
    import os
    import resource

    files = ngram_model.SharedArrays(str(tmp_path))
    for i in range(200):
        files.write(f"part-{i}", np.array([i, i + 1]))
    limits = resource.getrlimit(resource.RLIMIT_NOFILE)
    resource.setrlimit(resource.RLIMIT_NOFILE, (max(map(int, os.listdir("/proc/self/fd"))) + 50, limits[1]))
    try:
        parts = [files.map(f"part-{i}", np.int64) for i in range(200)]
    finally:
        resource.setrlimit(resource.RLIMIT_NOFILE, limits)
    assert [p.tolist() for p in parts] == [[i, i + 1] for i in range(200)]


def test_short_texts_leave_little_padding():
    packer = packing.Packer(packing.Limits(), 0)
    for i in range(20_000):
        packer.add(i, np.array([5, 6, 1], "<u4").tobytes())
    packer.finish()
    held = Counter()
    for _, _, length, _, _, sequence, *_ in packer.rows:
        held[sequence] += length
    padding = sum(0 if n & (n - 1) == 0 else 2048 - n for n in held.values())
    assert sum(held.values()) == 60_000 and padding < 0.04 * 60_000
    assert max(Counter(r[5] for r in packer.rows).values()) <= packing.Limits().segments


def test_a_long_word_doesnt_end_a_clause():
    # Made up for the test.
    model = toxicity.Model()
    assert {model.weight(f"you {'x' * n} idiot") for n in (3, 50, 500, 5000)} == {model.weight("you are idiot")}


def test_deeply_nested_pages_take_time_in_proportion():
    import time

    def seconds(depth: int) -> float:
        start = time.process_time()
        text = main_text.main_text("<div><p>one, two, three, four</p>" * depth + "</div>" * depth)
        assert text.count("four") >= 1
        return time.process_time() - start

    seconds(500)
    assert seconds(16_000) < 40 * seconds(1_000)


def test_repeated_vectors_count_once(spark, none):
    rows = [(1, [3, 0]), (1, [3, 0]), (2, [2, 0]), (2, [2, 0]), (2, [2, 0]), (3, [1, 5])]
    table = spark.createDataFrame(rows, "vec_id long, parts array<long>").repartition(3)
    found = vector_file.top_inner_products(table, table.where("vec_id = 1"), k=2).collect()
    assert sorted(tuple(r) for r in found) == [(1, 1, 2, 6), (1, 2, 3, 3)]
    assert vector_file.top_inner_products(table.where("vec_id > 5"), table, k=2).count() == 0


def test_queries_are_not_broadcast_with_each_block_of_vectors(spark, monkeypatch, capsys):
    monkeypatch.setattr(vector_file, "ROWS_A_BLOCK", 50)
    monkeypatch.setattr(vector_file, "QUERIES_A_BLOCK", 20)
    table = spark.range(400).selectExpr("id vec_id", "array(id % 7 - 3, 1000 * (id % 11), -70000 * (id % 2)) parts")
    found = vector_file.top_inner_products(table, table.where("vec_id % 4 = 0"), k=3)
    rows = {r.vec_id: np.array(r.parts) for r in table.collect()}
    want = [(q, n + 1, i, -s) for q in range(0, 400, 4)
            for n, (s, i) in enumerate(sorted((-int(rows[q] @ v), i) for i, v in rows.items() if i != q)[:3])]
    assert sorted(tuple(r) for r in found.collect()) == want
    found.explain()
    plan = capsys.readouterr().out
    assert "MapInArrow" in plan and "Broadcast" not in plan
