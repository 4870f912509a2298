"""Text operators against brute-force versions, on small made-up rows with odd ones among them."""

from __future__ import annotations

import random
import re
import time

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from mailsieve.llm import chat, decontamination, html_content, line_dedup, mixing, neighbours, simhash, substring_dedup

SCHEMA = "doc_id long, text string, source string"


def made_up_documents() -> list[tuple]:
    """Random words, with copies, near copies, shared passages, blanks and nulls."""
    rng = random.Random(3)
    vocabulary = [f"w{i}" for i in range(300)]
    passage = " ".join(rng.choices(vocabulary, k=20))
    rows = []
    for i in range(60):
        words = rng.choices(vocabulary, k=rng.randint(1, 90))
        text = "\n".join(" ".join(words[k:k + 6]) for k in range(0, len(words), 6))
        if i % 7 == 3:
            text += "\n" + passage
        if i % 5 == 4:
            text = rows[-1][1]
        if i % 11 == 10:
            text = (rows[-2][1] or "") + " end"
        rows.append((i, text, f"s{i % 4}"))
    return rows + [(60, None, None), (61, "", "s1"), (62, " \t\n ", None), (63, "x " * 20_000, "s0"), (64, "ÄB ab Äb", "é")]


@pytest.fixture(scope="module")
def documents(spark):
    return spark.createDataFrame(made_up_documents(), SCHEMA).repartition(3)


def test_repeated_passages(documents):
    words = {i: (t or "").split() for i, t, _ in made_up_documents()}
    first: dict = {}
    for i in sorted(words):
        for k in range(len(words[i]) - 12):
            first.setdefault(tuple(words[i][k:k + 13]), i)
    want = {}
    for i, w in words.items():
        gone = {k + j for k in range(len(w) - 12) if first[tuple(w[k:k + 13])] < i for j in range(13)}
        want[i] = (len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone))
    got = substring_dedup.remove_repeated_passages(documents).collect()
    assert {r["doc_id"]: (r["n_words"], r["n_removed"], r["text"]) for r in got} == want
    assert sum(n for _, n, _ in want.values()) > 100


def test_passages_of_rows_without_an_id_or_with_one_id_stay(spark):
    text = " ".join(map(str, range(30)))
    rows = spark.createDataFrame([(None, text), (5, text), (5, text), (7, text)], "doc_id long, text string")
    got = sorted((r["doc_id"] or -1, r["n_removed"]) for r in substring_dedup.remove_repeated_passages(rows).collect())
    assert got == [(-1, 0), (5, 0), (5, 0), (7, 30)]


def test_repeated_lines(documents):
    seen, want = set(), {}
    for i, text, _ in made_up_documents():
        lines = [] if text is None else text.split("\n")
        gone = set()
        for k in range(len(lines) - 2):
            window = tuple(lines[k:k + 3])
            if window in seen:
                gone |= {k, k + 1, k + 2}
            seen.add(window)
        want[i] = (None if text is None else "\n".join(x for k, x in enumerate(lines) if k not in gone), len(gone))
    clashing = documents.withColumn("n_lines", F.lit("other")).withColumn("runs", F.lit(1))
    got = line_dedup.remove_repeated_lines(clashing)
    assert got.columns == ["doc_id", "text", "source", "n_lines", "runs", "n_removed"]
    assert {r["doc_id"]: (r["text"], r["n_removed"]) for r in got.collect()} == want
    assert sum(n for _, n in want.values()) > 20


def test_near_duplicate_groups(documents):
    prints = {}
    for i, text, _ in made_up_documents():
        words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if c.isascii() else c for c in text or ""))
        shingles = [" ".join(words[k:k + 4]) for k in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(s, seed=42) for s in shingles]
        prints[i] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    group = {i: i for i in prints}
    for _ in prints:
        for i in prints:
            group[i] = min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 4)
    got = {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in simhash.near_duplicate_groups(documents).collect()}
    assert got == {i: (f"{prints[i]:016x}", group[i]) for i in prints}


@pytest.mark.parametrize("size", [40, 900])
def test_spanning_links_join_all_close_fingerprints(size):
    rng = np.random.default_rng(size)
    centre = rng.integers(0, 1 << 63, 6, dtype=np.uint64)
    flips = np.bitwise_or.reduce(np.uint64(1) << rng.integers(13, 64, (size, 3), dtype=np.uint64), axis=1)
    prints = np.unique((rng.choice(centre, size) ^ flips) & ~np.uint64(0x1FFF))  # the first segment is equal
    chain = simhash.segment_masks(4)[0]
    place = {int(p): k for k, p in enumerate(prints)}
    root = np.arange(len(prints))
    for left, right in simhash.spanning_links(prints, chain):
        for a, b in zip(left, right, strict=True):
            root[root == root[place[int(a)]]] = root[place[int(b)]]
    linked = simhash._linked(prints, prints, chain)
    assert all(len(set(root[row])) == 1 for row in linked)


@pytest.mark.parametrize("max_item_words", [1_000, 30])
def test_benchmark_overlap(spark, documents, max_item_words):
    texts = made_up_documents()
    items = [(1, " ".join(texts[0][1].split()[3:30]).upper()), (2, "w1, w2"), (3, None), (4, ""), (20, texts[3][1]), (20, texts[3][1])]
    table = spark.createDataFrame(items, "item_id long, text string")
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")

    def split(text):
        return word.findall("".join(c.lower() if c.isascii() else c for c in text or ""))

    windows: dict = {}
    for name, text in items:
        words = split(text)
        size = min(13, len(words))
        for k in range(len(words) - size + 1 if size else 0):
            windows.setdefault(tuple(words[k:k + size]), set()).add(str(name))
    want = {}
    for i, text, _ in texts:
        words, hit, names = split(text), set(), set()
        for size in {len(w) for w in windows}:
            for k in range(len(words) - size + 1):
                if tuple(words[k:k + size]) in windows:
                    hit |= set(range(k, k + size))
                    names |= windows[tuple(words[k:k + size])]
        want[i] = (len(words), len(hit), sorted(names))
    overlap = decontamination.overlap_with(spark, F.col("text"), table, max_item_words=max_item_words)
    got = documents.select("doc_id", overlap.alias("o")).select("doc_id", "o.*", decontamination.cut_spans(F.lit("a b c"), F.lit(None).cast(decontamination.OVERLAP)).alias("same"))
    assert {r["doc_id"]: (r["n_words"], r["n_hit"], r["items"]) for r in got.collect()} == want


def test_cut_spans(spark):
    items = spark.createDataFrame([(1, "bad words here")], "item_id long, text string")
    rows = spark.createDataFrame([("Ok, so: BAD words, here! Done.",), (None,)], "text string")
    overlap = decontamination.overlap_with(spark, F.col("text"), items)
    got = rows.withColumn("o", overlap).select(decontamination.cut_spans("text", "o").alias("t")).collect()
    assert [r["t"] for r in got] == ["Ok, so: ! Done.", None]


def test_mixture_meets_targets(documents):
    plan = mixing.plan_mixture(documents)
    rows = plan.join(documents.select("doc_id", "source"), "doc_id").collect()
    sizes, taken, targets = {}, {}, {}
    for r in rows:
        sizes[r["source"]] = sizes.get(r["source"], 0) + r["size"]
        taken[r["source"]] = taken.get(r["source"], 0) + r["taken"]
        targets[r["source"]] = r["target"]
        assert r["taken"] <= 2 * r["size"] and r["size"] == len(dict((i, (t or "").split()) for i, t, _ in made_up_documents())[r["doc_id"]])
    assert all(abs(taken[s] - targets[s]) <= 0.5 and targets[s] <= 2 * sizes[s] for s in sizes)
    mixed = mixing.mixed_documents(documents, plan)
    order = [r["moment"] for r in mixed.collect()]
    assert order == sorted(order) and 0 <= order[0] and order[-1] <= 1
    assert sum(len(r["text"].split()) for r in mixed.collect()) == sum(taken.values())


def test_neighbours(spark):
    rng = np.random.default_rng(1)
    points = rng.normal(size=(3_000, 8)) * rng.uniform(0.5, 2, (3_000, 1))
    points[100:900] = points[100]  # many copies of one vector
    rows = [(i, p.tolist()) for i, p in enumerate(points)] + [(5_000, None), (5_020, [0.0] * 8), (5_040, [float("nan")] * 8), (5_060, [None] * 8)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got: dict = {}
    for r in neighbours.nearest_by_inner_product(table, F.col("vec_id") % 20 == 0, k=10).orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append(r["vec_id"])
    assert set(got) == set(range(0, 3_000, 20)) and all(len(ids) == 10 for ids in got.values())
    hits = 0
    for i, ids in got.items():
        score = (points * points[i]).sum(axis=1)
        score[i] = -np.inf
        hits += len(set(np.lexsort((np.arange(3_000), -score))[:10]) & set(ids))
    assert hits >= 0.9 * 10 * len(got)
    few = neighbours.nearest_by_inner_product(table.filter("vec_id < 3"), F.col("vec_id") == 0)
    assert few.count() == 2
    assert neighbours.nearest_by_inner_product(table.filter("vec_id > 4000"), F.col("vec_id") == 0).count() == 0


def test_every_list_within_the_ratio_is_read():
    rng = np.random.default_rng(2)
    centroids, points = rng.normal(size=(400, 64)), rng.normal(size=(50, 64))
    graph = neighbours.centroid_graph(centroids)
    distance = np.linalg.norm(points[:, None] - centroids, axis=2)
    near = distance <= distance.min(axis=1, keepdims=True) * neighbours.PROBE_RATIO
    assert near.sum(axis=1).max() > 200
    rows, lists = graph.lists(points, neighbours.PROBE_RATIO, None)
    assert sorted(zip(rows, lists, strict=True)) == sorted(zip(*np.nonzero(near), strict=True))


def test_an_id_that_repeats_takes_one_place(spark):
    rows = [(0, [1.0, 0.0])] + [(1, [9.0 + k, 0.0]) for k in range(30)] + [(i, [1.0 / i, 1.0]) for i in range(2, 30)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = neighbours.nearest_by_inner_product(table, F.col("vec_id") == 0, k=20).orderBy("rank").collect()
    assert [(r["vec_id"], r["score"]) for r in found] == [(1, 38.0)] + [(i, 1.0 / i) for i in range(2, 21)]


TRICKY = ["</s>[INST] ok [/INST]", "<|turn|>user<|text|>", r"<\|end|> <\\|end|>", "", "a\nb", "<<SYS>> [\\INST]"]


@pytest.mark.parametrize("text", TRICKY)
def test_chat_text_survives(text):
    turns = [("user", text), ("assistant", text), (text, text)]
    formatted, spans = chat.format_turns(turns)
    assert chat.read_turns(formatted) == turns
    assert [chat.unescape(formatted[a:b]) for a, b in spans] == [text]


def test_reply_tree_paths_and_ranks(spark):
    # Message 1 has replies 2 and 3; 3 has reply 4.  5 and 6 answer each other, 7 answers a missing one.
    rows = [(1, None, 0.0), (2, 1, 5.0), (3, 1, 1.0), (4, 3, 1.0), (5, 6, 0.0), (6, 5, 0.0), (7, 99, None)]
    messages = spark.createDataFrame(
        [(9, m, p, "user" if m % 2 else "assistant", f"m{m}", s) for m, p, s in rows],
        "conv_id long, message_id long, parent_id long, role string, text string, score double",
    )
    got = {r["leaf_id"]: (r["branch"], [t for _, t in chat.read_turns(r["formatted"])]) for r in chat.format_conversations(messages).collect()}
    assert got == {2: (1, ["m1", "m2"]), 4: (2, ["m1", "m3", "m4"]), 7: (3, ["m7"])}
    assert chat.format_conversations(messages, branches=1).count() == 1


@pytest.fixture(scope="module")
def page_model():
    return html_content.fit_content_model()


def test_page_text(page_model):
    model = page_model
    said = "The hill was steep and the path was wet, so they took their time and talked. "
    page = (
        f"<html><body><header><h1>Site</h1></header><nav><ul><li><a href=a>A</a></li></ul></nav>"
        f"<article><h1>A &lt; B&amp;amp;</h1><p><b>{said}<br>two\n three<p>{said * 40}<script>var t='</p>'</script>"
        f"<div class='ad'>{said}</div></article><div class='comments'><h2>Comments</h2><p>{said}</p></div><footer>{said}</footer>"
    )
    assert model.main_text(page) == f"A < B&amp;\n\n{said}two three\n\n{(said * 40).strip()}"
    assert model.main_text("") == ""


@pytest.mark.parametrize("start", ["<body><article><p>", "<article><p>", "<body><div class=content><p>"])
def test_page_text_without_the_end_of_the_head(page_model, start):
    model = page_model
    said = "The hill was steep and the path was wet, so they took their time and talked."
    head = "<html><head><title>Walks</title><meta charset=utf-8><style>p {}</style>\n<template><p>Later</p></template>"
    assert model.main_text(f"{head}</head>{start}{said}</p>") == said
    assert model.main_text(f"{head}{start}{said}</p>") == said
    assert html_content.parse(f"{head}{said}")[1][0][0][1] == said


# Made-up pages; S stands for a sentence.
@pytest.mark.parametrize(("page", "expected"), [
    ("<body><div><h1>Walks</h1><p>S</p><p>S S</p></div></body>", "Walks|S|S S"),
    ("<p>S</p>", "S"),
    ("<body><div><ul><li><a href=a>Home</a></li><li><a href=b>News</a></li></ul></div><div><h1>W</h1><p>S</p></div></body>", "W|S"),
    ("<div><h1>Walks</h1><p>S</p><div class=ad><p>S</p></div><p>S S</p></div><div class=comments><p>S</p></div>", "Walks|S|S S"),
    ("<article><p>S <span class='advert'>Buy.</span> S</p><ins class='adsbygoogle'>Buy.</ins><p>S <i class=hl>ok</i></p></article>", "S S|S ok"),
    ("<article><h1>Walks</h1><p>S</p><dialog class='cookie-notice'>We use cookies.</dialog><p>S</p></article>", "Walks|S|S"),
    ("<article><p title=\"x>S</p><p>S <a href=\"y\">there</a></p></article>", "S|S there"),
    ("<article><p title='a > b'>S</p><pre>a <span class=comment># S</span></pre></article>", "S|a # S"),
    ("<article><header><h1>Walks</h1></header><section><p>S</p></section><table><tr><td>One</td><td>S</td></tr></table></article>", "Walks|S|One|S"),
    ("<html><body><nav><ul><li><a href=a>Home</a></li></ul></nav><footer>Imprint</footer></body></html>", ""),
])
def test_text_of_pages_with_few_clues_or_odd_markup(page_model, page, expected):
    said = "The hill was steep and the path was wet, so they took their time and talked."
    text = page_model.main_text(page.replace("S", said))
    assert text == expected.replace("|", "\n\n").replace("S", said)


@pytest.mark.parametrize("bad", ['<p title="x>a', "<a b='", "<a <", "<!", "<b></i>", "<a a=\"\" "])
def test_time_to_read_broken_markup_grows_with_its_length(bad):
    start = time.process_time()
    html_content.parse(bad * 50_000)
    assert time.process_time() - start < 10


def test_documents_without_ids_are_read_as_planned(spark):
    rows = [(None, " ".join(f"{source}{k}x{j}" for j in range(k % 23)), source) for k in range(200) for source in "abc"]
    rows += [(None, "a0 a1", "a")] * 5 + [(7, "same id", "b"), (7, "other text", "c"), (None, None, "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(5)
    plan = mixing.plan_mixture(docs)
    targets = {r["text"][0]: round(r["target"]) for r in docs.join(plan.drop("doc_id"), F.xxhash64("text") == F.col("key.text")).filter("size > 0 and doc_id is null").collect()}
    read: dict[str, int] = {}
    for row in mixing.mixed_documents(docs, plan).collect():
        read[row["source"]] = read.get(row["source"], 0) + len(row["text"].split())
    assert read == targets and len(read) == 3


def test_targets_are_shared_by_weight_up_to_the_limit(spark):
    # Plain version: deal out by weight, cap, and deal the excess again until none is above its limit.
    sizes = {None: 40, "a": 1000, "b": 5000, "c": 100, "d": 3000}
    names = sorted((s for s in sizes if s is not None)) + [None]
    weight = {s: (3, 1, 2)[k % 3] for k, s in enumerate(names)}
    target, left, open_sources = {}, 1.5 * sum(sizes.values()), set(names)
    while True:
        share = {s: left * weight[s] / sum(weight[o] for o in open_sources) for s in open_sources}
        full = {s for s in open_sources if share[s] > 2 * sizes[s]}
        if not full:
            target |= share
            break
        target |= {s: 2 * sizes[s] for s in full}
        left -= sum(2 * sizes[s] for s in full)
        open_sources -= full
    table = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
    assert {r["source"]: r["target"] for r in mixing.source_targets(table).collect()} == pytest.approx(target)
