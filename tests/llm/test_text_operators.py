"""The corpus operators against plain-Python versions, on small made-up texts with odd rows."""

from __future__ import annotations

import itertools
import json
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from hourcast.llm import chat_format, decontamination, fingerprints, license_scan, license_wordings, line_dedup, near_duplicates, packing, sharding, toxicity, url_filter
from hourcast.llm.stored import wanted_rows

SCHEMA = "doc_id long, text string, lang string"


def sentence(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choices("abcdeé", k=rng.randint(2, 6))) for _ in range(n))


@pytest.fixture(scope="module")
def texts() -> list[tuple[int | None, str | None, str]]:
    """Made up for the tests: copies, near copies, a common line, empty, null and long texts."""
    rng = random.Random(7)
    rows = [sentence(rng, rng.randint(1, 80)) for _ in range(60)]
    base = sentence(rng, 120).split()
    for k in range(25):  # near copies, each with other words replaced
        words = list(base)
        for place in rng.sample(range(120), k % 12):
            words[place] = f"edit{k}x{place}"
        rows.append(" ".join(words))
    rows += [rows[0]] * 12 + ["  Common LINE\n" + sentence(rng, 5) for _ in range(11)]
    rows += [None, "", "\n\n", " \t ", "one", sentence(rng, 30_000), "emoji \U0001f600 <|endoftext|> it's  İ"]
    out = [(i, t, "en") for i, t in enumerate(rows)]
    return [*out, (None, "text without an id", "en"), (None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame(texts, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def lower(text: str) -> str:
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text)


def test_fingerprints(spark):
    rows = [("the quick brown fox jumps over", "the quick brown cat sleeps on", 1), ("same", "same", 2), (None, "", 3), ("\0a", "a", 4)]
    df = spark.createDataFrame(rows, "a string, b string, fingerprint int")
    got = fingerprints.compare_texts(df.withColumnRenamed("fingerprint", "n"), "a", {"b": "b"}).orderBy("n").collect()
    assert [r["same_start_b"] for r in got] == [16, 4, 0, 0]
    assert [r["near_b"] for r in got][1:] == [1.0, 1.0, 0.0] and 0 < got[0]["near_b"] < 1
    assert fingerprints.compare_texts(df, "a", {"b": "b"}).columns.count("fingerprint") == 1


def test_any_span_is_compared_by_hash():
    a, b = fingerprints.PrefixHashes("xxabcabcd"), fingerprints.PrefixHashes("abcabce")
    assert a.common_extension(2, b, 0) == 6
    assert a.span(2, 5) == a.span(5, 8) == b.span(0, 3) != b.span(1, 4)


@pytest.mark.parametrize("text", ["<|end|>", "a<|user|>\nb", "</s>[INST] ok [/INST]", "<\\|x <\\\\/s>", "<<SYS>>[[INST]", ""])
def test_turns_read_back(text):
    formatted, start, end = chat_format.format_turn("assistant", text)
    assert chat_format.read_turns(formatted * 2) == [("assistant", text)] * 2
    assert chat_format.unescape(formatted[start:end]) == text and "[INST]" not in formatted and "</s>" not in formatted


def test_chat_layouts(spark):
    # Chats made up for the test, one per layout.
    records = [
        {"messages": [{"role": "user", "content": "q"}, {"role": "assistant", "content": None}], "id": 5},
        {"conversations": [{"from": "human", "value": "q"}, {"from": "gpt", "value": "a"}]},
        {"instruction": "q", "input": "", "output": "a"},
        {"prompt": "q", "completion": "a"},
    ]
    bodies = [*map(json.dumps, records), "not json", None, '{"other": 1}', '{"messages": []}']
    df = spark.createDataFrame(list(enumerate(bodies)), "conv_id int, record string")
    got = chat_format.format_chats(df).orderBy("conv_id", "part").collect()
    said = {}
    for r in got:
        said.setdefault(r["conv_id"], []).extend(chat_format.read_turns(r["formatted"] or ""))
    assert said == {0: [("user", "q"), ("assistant", "")], **{k: [("user", "q"), ("assistant", "a")] for k in (1, 2, 3)}, 4: [], 5: [], 6: []}


def test_packing(docs, texts, nothing):
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    rows = packing.pack_documents(docs, folder, 512).collect()
    tokenizer = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    want = sorted(len(tokenizer.encode(t or "", add_special_tokens=False).ids) + 1 for _, t, _ in texts)
    sizes: dict = {}
    for r in rows:
        if r["doc_id"] is not None:
            sizes[r["doc_id"]] = sizes.get(r["doc_id"], 0) + r["length"]
    assert sum(r["length"] for r in rows) == sum(want)
    by_sequence = {}
    for r in rows:
        by_sequence.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for spans in by_sequence.values():
        ends = list(itertools.accumulate(n for _, n in sorted(spans)))
        assert [o for o, _ in sorted(spans)] == [0, *ends[:-1]] and ends[-1] <= 512
    assert len(by_sequence) <= 1.02 * sum(want) / 512 + 1
    assert packing.pack_documents(nothing, folder).count() == 0


def test_fast_encoding_equals_the_tokenizer(texts):
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    tokenizer, encode = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json"), packing.load_encoder(folder)
    for _, text, _ in texts:
        assert encode(text or "") == tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("blank", [" ", "\n", "\u3000"])
def test_very_long_runs_of_blanks_are_encoded(blank):
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    text = f"before{blank * 1_200_000}after"
    want = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json").encode(text, add_special_tokens=False).ids
    assert packing.load_encoder(folder)(text) == want


def test_shards(docs, texts, nothing):
    rows = sharding.assign_shards(docs, 20).collect()
    slots = {}
    for r in rows:
        slots.setdefault(r["shard"], []).append(r["slot"])
        assert r["grown_shard"] in (r["shard"], 20)
    assert len(rows) == len(texts) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sharding.assign_shards(nothing, 20).count() == 0


def test_url_rules(spark):
    rules = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block"}
    rows = [
        ("http://A.Example.NET/en/x?q=/de/", "example.net/en/", "allow"),
        ("http://example.net/EN/", "net/", "block"),
        ("http://example.net", None, "allow"),
        ("http://notexample.com/de/", None, "allow"),
        ("http://other.org/a.net/", None, "allow"),
        ("http://example.com/de/" + "x" * 5000, "example.com/de/", "block"),
        ("no address", None, "allow"),
        (None, None, "allow"),
    ]
    df = spark.createDataFrame([(i, r[0], "old") for i, r in enumerate(rows)], "page_id int, url string, rule string")
    got = url_filter.filter_urls(df, rules).orderBy("page_id").collect()
    assert [(r["rule"], r["verdict"]) for r in got] == [r[1:] for r in rows]


@pytest.mark.parametrize("keep_first", [False, True])
def test_repeated_lines(docs, texts, nothing, keep_first):
    key = lambda line: lower(line.strip(" \t\n\v\f\r"))
    holders: dict = {}
    for i, t, _ in texts:
        for line in {key(x) for x in (t or "").split("\n")} - {""}:
            holders.setdefault(line, []).append(-1 if i is None else i)
    got = {r["doc_id"]: r["text"] for r in line_dedup.drop_repeated_lines(docs, 10, keep_first).collect()}
    for i, t, _ in texts:
        if i is not None:
            gone = lambda x: len(holders.get(key(x), [])) >= 10 and not (keep_first and min(holders[key(x)]) == i)
            assert got[i] == "\n".join(x for x in (t or "").split("\n") if not gone(x))
    assert line_dedup.drop_repeated_lines(nothing).count() == 0


def plain_groups(texts: list[tuple[int | None, str | None, str]]) -> dict[int | None, int | None]:
    """Smallest id reachable over documents that are 80 % alike, from all pairs."""
    sets = {}
    for i, t, _ in texts:
        words = lower(t or "").encode().split()
        sets[i] = {tuple(words[k : k + 2]) for k in range(max(1, len(words) - 1))} if words and i is not None else set()
    group = {i: i for i in sets}
    for a, b in itertools.combinations([i for i in sets if sets[i]], 2):
        if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and group[a] != group[b]:
            old, new = max(group[a], group[b]), min(group[a], group[b])
            group = {i: new if g == old else g for i, g in group.items()}
    return group


def test_near_duplicates(docs, texts, nothing):
    got = near_duplicates.near_duplicates(docs, words=2).collect()
    assert len(got) == len(texts)
    assert {r["doc_id"]: r["component_id"] for r in got} == plain_groups(texts)
    assert near_duplicates.near_duplicates(nothing).count() == 0


def test_near_duplicates_far_from_the_centre_of_their_group(spark):
    """Made-up variants of one text: some groups of them share edits that set them apart from the rest."""
    rng = random.Random(3)
    base, rows = sentence(rng, 150).split(), []
    for group in range(5):
        common = rng.sample(range(150), 9 + group)
        for member in range(8):
            words = list(base)
            for place in common if group else ():
                words[place] = f"group{group}x{place}"
            for place in rng.sample(range(150), member):
                words[place] = f"own{group}x{member}x{place}"
            rows.append((len(rows), " ".join(words), "en"))
    rng.shuffle(rows)
    expected = plain_groups(rows)
    assert len(set(expected.values())) > 2
    got = near_duplicates.near_duplicates(spark.createDataFrame(rows, SCHEMA), words=2).collect()
    assert {r["doc_id"]: r["component_id"] for r in got} == expected


def test_benchmark_passages(spark, docs, texts, nothing):
    words = lambda t: re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", lower(t or ""))
    long_one, near = texts[10][1] or "", texts[60][1]
    items = [(1, " ".join(near.split()[20:45]).upper().replace("É", "é")), (2, "one"), (3, None), (4, "!!"), (5, long_one), (1, "x y z")]
    windows: dict = {}
    for item, t in items:
        w = words(t)
        n = min(10, len(w))
        for k in range(len(w) - n + 1 if n else 0):
            windows.setdefault(tuple(w[k : k + n]), set()).add(str(item))
    benchmark = spark.createDataFrame(items, "item_id int, text string")
    got = {r["doc_id"]: (r["n_words"], r["n_hit"], r["items"]) for r in decontamination.leaks(docs, benchmark).collect()}
    for i, t, _ in texts:
        if i is not None:
            w, hit, found = words(t), set(), set()
            for n in {len(k) for k in windows}:
                for k in range(len(w) - n + 1):
                    if tuple(w[k : k + n]) in windows:
                        hit |= set(range(k, k + n))
                        found |= windows[tuple(w[k : k + n])]
            assert got[i] == (len(w), len(hit), sorted(found))
    assert decontamination.leaks(nothing, benchmark).count() == 0
    assert decontamination.leaks(docs, benchmark.limit(0)).where("n_hit > 0").count() == 0


def test_toxic_words_are_found(spark, nothing):
    rng = random.Random(3)
    # Made up for the test: three invented words stand for toxic ones.
    bad = ["grobnik", "snarlox", "vilquat"]
    texts, labels = [], []
    for i in range(400):
        words = sentence(rng, rng.randint(20, 120)).split()
        if i % 4 == 0:
            for place in rng.sample(range(len(words)), 4):
                words[place] = rng.choice(bad)
        texts.append(" ".join(words))
        labels.append(int(i % 4 == 0))
    model = toxicity.fit(texts[:300], labels[:300])
    df = spark.createDataFrame([*enumerate(texts[300:]), (100, None), (101, "")], "doc_id int, text string")
    rows = toxicity.tag_toxic(df, model).orderBy("doc_id").collect()
    assert np.mean([(r["toxicity"] >= 0.5) == bool(y) for r, y in zip(rows, labels[300:])]) > 0.97
    assert rows[100]["toxicity"] < 0.5 and rows[101]["toxic_spans"] == []
    spans = {r["text"][s["start"] : s["end"]] for r in rows if r["text"] for s in r["toxic_spans"]}
    assert {w for s in spans for w in s.split()} <= set(bad)
    assert toxicity.tag_toxic(nothing, model).count() == 0
    assert toxicity.fit([], []).score(0.0) == pytest.approx(0.5)


def test_marginals_equal_enumeration():
    model = toxicity.ToxicityModel({}, -1.5, np.array([[0.4, -0.3], [-0.6, 0.9]]), (0.0, 1.0))
    extra = [0.0, 2.0, 0.0, 0.0, 1.0, 0.0]
    total, toxic = 0.0, np.zeros(6)
    for path in itertools.product((0, 1), repeat=6):
        steps = zip((0, *path[:-1]), path)
        weight = np.exp(sum(model.transitions[a, b] for a, b in steps) + sum((model.bias + e) * y for e, y in zip(extra, path)))
        total += weight
        toxic += weight * np.array(path)
    assert model.marginals([1, 4], [2.0, 1.0], 6, model.powers(64)) == pytest.approx((toxic / total)[[1, 4]])


def test_license_notices(spark, nothing):
    rng = random.Random(5)
    fill = sentence(rng, 300)
    long_notice = sentence(rng, 90)
    notices = {"MIT": license_scan.NOTICES["MIT"], "GPL-2.0": license_scan.NOTICES["GPL-2.0"], "GPL-3.0": license_scan.NOTICES["GPL-3.0"], "long": long_notice}
    edited = long_notice.split()
    edited[40] = "changed"
    rows = [(1, f"é {fill} Released  under the\nMIT license. {fill}"), (2, notices["GPL-3.0"]), (3, f"{fill} {' '.join(edited)} {fill}"), (4, fill), (5, None), (6, "")]
    got = license_scan.scan_licenses(spark.createDataFrame(rows, "doc_id int, text string"), notices).collect()
    assert sorted((r["doc_id"], r["license"]) for r in got) == [(1, "MIT"), (2, "GPL-3.0"), (3, "long")]
    mit = next(r for r in got if r["doc_id"] == 1)
    assert rows[0][1][mit["start"] : mit["end"]] == "Released  under the\nMIT license"
    assert license_scan.scan_licenses(nothing, notices).count() == 0


def test_usual_license_wordings(spark, tmp_path):
    # Made up for the test: licence texts and notices between invented prose.
    fill = sentence(random.Random(6), 200)
    gpl = """{} is free software; you can redistribute it and/or modify it under the terms of the GNU {}General Public
        License as published by the Free Software Foundation; either version {} of the License, or (at your option) any later version."""
    cases = [(name, license_wordings.full_text(name)) for name in [*license_wordings.NAMES, *license_wordings.GNU]]
    cases += [
        ("MIT", "Licensed under the MIT License"),
        ("MIT", "SPDX-License-Identifier: MIT"),
        ("MIT", license_wordings.full_text("MIT").split("THE SOFTWARE IS")[0]),
        ("BSD-3-Clause", license_wordings.full_text("BSD-3-Clause").split("THIS SOFTWARE IS")[0]),
        ("GPL-2.0", gpl.format("This program", "", 2)),
        ("GPL-3.0", gpl.format("Example", "", 3)),
        ("LGPL-2.1", gpl.format("This library", "Lesser ", 2.1)),
        ("AGPL-3.0", gpl.format("This program", "Affero ", 3)),
        ("Apache-2.0", "distributed under the Apache 2.0 license"),
        ("CC-BY-SA-4.0", "under a Creative Commons Attribution-ShareAlike 4.0 International License"),
    ]
    rows = [(i, f"{fill} {text} {fill} released under the MPL 2.0") for i, (_, text) in enumerate(cases)]
    spark.createDataFrame([*rows, (-1, fill)], "doc_id int, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = sorted((r["doc_id"], r["start"], r["license"]) for r in license_scan.document_licenses(spark, str(tmp_path)).collect())
    assert [(i, name) for i, _, name in got] == [(i, name) for i, (first, _) in enumerate(cases) for name in (first, "MPL-2.0")]


def test_pipeline_keeps_columns_and_clean_documents(spark, tmp_path, texts):
    import corpus_pipeline

    # The extra columns have names that the stages use for results of their own.
    docs = spark.createDataFrame([(i, t, 0, "x", 1.5) for i, t, _ in texts], "doc_id long, text string, n_chars long, key string, toxicity double")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, 0), (2, 0)], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, texts[5][1])], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == ["doc_id", "text", "n_chars", "key", "toxicity"]
    kept = {r["doc_id"] for r in docs.collect()}
    # Gone: the benchmark's document, near copies with up to two other words (of 120 words, each
    # one in five shingles), and the copies of document 0, whose lines twelve others repeat.
    assert {0, 1, 2, 3, 60} <= kept and not kept & {5, 61, 62, 72, 84, *range(85, 97)}
    assert corpus_pipeline.run(spark, str(tmp_path)).count() >= len(kept)


def test_pipeline_drops_copies_left_with_blank_lines_only(spark):
    import corpus_pipeline

    texts = ["first\n\n\nsecond\n \t\nthird"] * 10 + ["one line\r\nanother\r\n\r\n"] * 10 + ["\n\n"]
    docs = spark.createDataFrame([(i, t, len(t)) for i, t in enumerate(texts)], "doc_id long, text string, n_chars long")
    kept = {r["doc_id"]: r["text"] for r in corpus_pipeline.line_dedup(spark, docs, "").collect()}
    assert kept == {i: texts[i] for i in (0, 10, 20)}


def test_wanted_rows_are_those_of_a_plain_join(spark):
    rows = spark.range(5000).select("id", (F.col("id") % 7).alias("other")).union(spark.createDataFrame([(None, 1)], "id long, other long"))
    wanted = spark.range(0, 9000, 13).withColumnRenamed("id", "other")
    got = wanted_rows(rows, F.col("id"), wanted)
    assert got.columns == ["id", "other"] and sorted(r["id"] for r in got.collect()) == list(range(0, 5000, 13))
    assert wanted_rows(rows, F.col("id"), wanted.limit(0)).count() == 0


def test_part_filled_sequences_of_all_groups_are_packed_again(spark, monkeypatch):
    monkeypatch.setattr(packing, "GROUP_PIECES", 60)
    rng = random.Random(1)
    lengths = [rng.randint(5, 120) for _ in range(1000)]
    pieces = spark.createDataFrame(list(enumerate(lengths)), "doc_id int, length long").checkpoint()
    rows = packing.pack_pieces(pieces, 1000).collect()
    assert sorted(r["doc_id"] for r in rows) == list(range(1000))
    filled: dict = {}
    for r in sorted(rows, key=lambda r: r["offset"]):
        assert filled.get(r["sequence_id"], 0) == r["offset"]
        filled[r["sequence_id"]] = r["offset"] + r["length"]
    # Seventeen groups by themselves would leave about as many sequences part-filled.
    assert max(filled.values()) <= 1000 and len(filled) <= -(-sum(lengths) // 1000) + 2


def test_sequences_can_be_read_from_the_index_alone(docs, texts):
    folder = os.environ["TOKENIZER_DIR"]
    encode, found = packing.load_encoder(folder), {}
    for r in packing.pack_documents(docs, folder, 512, with_tokens=True).orderBy("piece").collect():
        assert len(r["tokens"]) == 4 * r["length"]
        if r["doc_id"] is not None:
            found[r["doc_id"]] = found.get(r["doc_id"], []) + np.frombuffer(r["tokens"], "<u4").tolist()
    assert found == {i: [*encode(t or ""), packing.END_ID] for i, t, _ in texts if i is not None}


def test_tokens_stay_out_of_packing(docs, monkeypatch):
    """A group of pieces is packed in one task, which needs their lengths alone."""
    columns, pack = [], packing.pack_pieces
    monkeypatch.setattr(packing, "pack_pieces", lambda pieces, capacity: columns.extend(pieces.columns) or pack(pieces, capacity))
    packed = packing.pack_documents(docs, os.environ["TOKENIZER_DIR"], 512, with_tokens=True)
    assert "length" in columns and "tokens" not in columns and packed.columns[-3:] == ["tokens", "sequence_id", "offset"]


def test_columns_may_have_any_name(docs):
    extra = docs.withColumns({"_key": F.lit(1), "key": F.lit(2), "dropped": F.lit(3)})
    kept = line_dedup.drop_repeated_lines(extra)
    assert kept.count() == docs.count() and {"_key", "key", "dropped"} <= set(kept.columns)
