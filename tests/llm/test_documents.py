"""Quality rules, mixing, decontamination, licences and site quality on small made-up tables."""

import re
from collections import Counter, defaultdict
from importlib.resources import files

import pytest

from larkspur.llm import decontamination, licenses, quality_rules, site_quality, source_mix
from larkspur.sources.tables import read_table

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, n_words string, rate int"
PROSE = "The cat sat by the door of the old house and it was cold, so that nobody in the town went out to look for it at night."
ODD = [(1, None), (2, ""), (3, " \t\n"), (4, PROSE), (5, PROSE), (6, "a b c d e f g h " * 3), (7, "a b c d e f g h\n" * 2 + "\n \n"),
       (8, "### $$ | <b>" * 10), (9, "x" * 50_000), (10, PROSE * 400), (11, "a a a a a a a a a"), (None, PROSE)]


@pytest.fixture()
def odd_docs(spark):
    return spark.createDataFrame([(d, t, None, "s", 0, "clash", 1) for d, t in ODD], SCHEMA)


def measured_in_python(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    seen = Counter(windows)
    repeated = {j for i, w in enumerate(windows) if seen[w] > 1 for j in range(i, i + 8)}
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
            len(lines) - len(set(lines)), len(repeated))


def test_measures_equal_python(spark, odd_docs, mid_dir):
    real = read_table(spark, mid_dir, "documents").select("doc_id", "text")
    for docs in (odd_docs, real):
        expected = Counter((r.doc_id, *measured_in_python(r.text)) for r in docs.select("doc_id", "text").collect())
        got = quality_rules.measured(docs).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
        assert Counter(map(tuple, got.collect())) == expected


def test_only_prose_stays_with_its_columns(spark, odd_docs):
    kept = quality_rules.keep_prose(spark, odd_docs, "")
    assert kept.columns == odd_docs.columns
    assert {(r.doc_id, r.n_words) for r in kept.collect()} == {(4, "clash"), (5, "clash"), (None, "clash")}


def test_clean_prose_of_all_kinds_stays(spark):
    """Texts made up for the test."""
    russian = "Кошка сидела у двери старого дома, и было холодно, так что никто из города не вышел искать её ночью, хотя все знали про это."
    docs = [(1, russian, "ru"), (2, russian, None), (3, PROSE.upper(), "en"), (4, " ".join(f"({w})," for w in PROSE.split()), "en"),
            (6, " ".join(f"kzx{i} qwv{i}" for i in range(40)), "en"),
            (7, " ".join(f"kzx{i} qwv{i}" for i in range(40)), None)]
    kept = quality_rules.keep_prose(spark, spark.createDataFrame(docs, "doc_id long, text string, lang string"), "")
    assert {r.doc_id for r in kept.collect()} == {1, 2, 3, 4}


def test_verdicts_of_the_table(spark, mid_dir):
    for r in quality_rules.quality_verdicts(spark, mid_dir).collect():
        assert r.base_failed == (r.n_words < 20 or 100 * r.n_repeat_words > 30 * r.n_words)
        assert not (r.base_failed and r.kept)


def test_targets_share_the_excess(spark):
    sizes = spark.createDataFrame([("a", 100, 3), ("b", 1000, 1), ("c", 900, 2), (None, 0, 3)], "source string, source_size long, weight int")
    got = {r.source: r.target for r in source_mix.source_targets(sizes).collect()}
    # 3,000 words: a takes 200 and the empty source none; b and c share 2,800 by 1 to 2, and c stops at 1,800.
    assert got == pytest.approx({"a": 200, "b": 1000, "c": 1800, None: 0})


def test_mix_meets_its_targets(spark, mid_dir, odd_docs):
    rows = source_mix.mixed_sizes(spark, mid_dir).collect()
    assert rows and all(r.taken <= 2 * r["size"] for r in rows)
    assert sum(r.taken for r in rows) == pytest.approx(1.5 * sum(r["size"] for r in rows), rel=0.1)
    assert sorted(map(tuple, source_mix.mixed_sizes(spark, mid_dir).collect())) == sorted(map(tuple, rows))
    docs = read_table(spark, mid_dir, "documents")
    times = Counter(r.doc_id for r in source_mix.mix_sources(spark, docs, mid_dir).collect())
    assert all(times[r.doc_id] * r["size"] == r.taken for r in rows)
    mixed = source_mix.mix_sources(spark, odd_docs.withColumn("source", odd_docs["lang"]), "")
    assert mixed.columns == odd_docs.columns
    assert source_mix.mix_sources(spark, odd_docs.limit(0), "").count() == 0


ITEMS = [(1, "Why did the grey heron leave the frozen lake before sunrise? It followed warm water towards the southern power plant."),
         (2, "yes it is"), (3, None), (4, " ".join(f"term{i} of" for i in range(150)) + ". The final part has its own words."),
         (1, "A second row with the same id speaks about copper kettles and quiet engineers in winter.")]


def test_leaks_are_found(spark):
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    filler = " ".join(f"the word{i} of" for i in range(400))
    texts = {1: f"{filler} {ITEMS[0][1].upper()} {filler}", 2: ITEMS[0][1][:58], 3: ITEMS[0][1].replace(" ", "\n").replace(",", ""),
             4: "yes it is", 5: None, 6: filler, 7: f"{filler} {ITEMS[3][1]}", 8: ITEMS[4][1], 9: " ".join(reversed(ITEMS[0][1].split()))}
    docs = spark.createDataFrame([(t, d, "x") for d, t in texts.items()], "text string, doc_id long, item_id string")
    leaks = {(r.doc_id, r.item_id) for r in decontamination.find_leaks(docs, items).collect()}
    assert leaks == {(1, 1), (3, 1), (7, 4), (8, 1)}
    clean = decontamination.without_leaks(docs, items)
    assert clean.columns == docs.columns and {r.doc_id for r in clean.collect()} == {2, 4, 5, 6, 9}
    assert decontamination.find_leaks(docs, items.limit(0)).count() == 0


def test_short_items_with_an_answer_are_found_whole(spark):
    items = spark.createDataFrame([(1, "Capital of Peru? Lima."), (2, "Who wrote Emma? Jane Austen."), *ITEMS[:2]], "item_id long, text string")
    docs = spark.createDataFrame([(1, "Quiz: capital of Peru?\nLIMA!"), (2, "Lima is the capital of Peru"), (3, "who wrote emma jane austen"),
                                  (4, "Who wrote Emma? Jane"), (5, "yes it is")], "doc_id long, text string")
    assert {(r.doc_id, r.item_id) for r in decontamination.find_leaks(docs, items).collect()} == {(1, 1), (3, 2)}
    assert {r.doc_id for r in decontamination.without_leaks(docs, items).collect()} == {2, 4, 5}


def test_several_indexes_find_the_same(spark, mid_dir, monkeypatch):
    docs, items = read_table(spark, mid_dir, "documents"), read_table(spark, mid_dir, "benchmark")
    once = sorted(map(tuple, decontamination.find_leaks(docs, items).collect()))
    words = {i: " ".join(decontamination.fold(t.encode())[k].decode() for k in range(len(decontamination.fold(t.encode())))) for i, t in
             (tuple(r) for r in items.collect())}
    whole = {(d, i) for d, t in docs.select("doc_id", "text").collect() for i, w in words.items()
             if f" {w} " in f" {b' '.join(decontamination.fold(t.encode())).decode()} "}
    assert whole and whole <= {(d, i) for d, i, *_ in once}
    monkeypatch.setattr(decontamination, "INDEX_ITEMS", 15)
    assert {r[:2] for r in map(tuple, decontamination.find_leaks(docs, items).collect())} >= whole


def test_licences_in_other_spellings(spark):
    mit = dict(licenses.KNOWN[::-1])["MIT"]
    text = max((t for i, t in licenses.KNOWN if i == "MIT"), key=len)
    docs = {1: "Copyright (c) 2020 Somebody\n\n" + text.upper().replace("LICENSE", "LICENCE"), 2: "Some prose.\nlicensed under the apache licence version 2.0",
            3: "It is not released under the MIT License.", 4: None, 5: "", 6: f"{mit}\nLicensed under CC BY 4.0."}
    frame = spark.createDataFrame(docs.items(), "doc_id long, text string")
    known = spark.createDataFrame(licenses.KNOWN + [("none", "...")], "license string, text string")
    got = {r.doc_id: (r.licenses, r.whole_text) for r in licenses.find_licenses(frame, known).collect()}
    assert got == {1: ("MIT", True), 2: ("Apache-2.0", False), 6: ("CC-BY-4.0,MIT", False)}


def test_standard_licence_files(spark):
    def standard(name):
        return files("larkspur.llm").joinpath("license_texts", f"{name}.txt").read_text("utf-8")

    names = ["Apache-2.0", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "MPL-2.0", "CC0-1.0", "BSD-2-Clause", "BSD-3-Clause", "MIT", "ISC"]
    docs = [(name, standard(name)) for name in names]
    # Wherever a line of the text begins with the word, it is no claim.
    docs += [(name, re.sub(r"(?i)(?<=[a-z,] )(copyright (?:notice|holder|owner|license)\b(?!\]))", r"\n\1", text)) for name, text in docs]
    for line in ("(c) 2020 Some Body", "© 2020 Some Body", "Copyright (c) 2020 Some Body", "Copyright Some Body. All rights reserved."):
        docs += [("MIT", f"MIT License\n\n{line}\n\n{standard('MIT')}"), ("ISC", f"{line}\n\n{standard('ISC')}")]
    docs += [("BSD-3-Clause", standard("BSD-3-Clause").replace("the copyright holder nor", "Some Body Inc. nor")),
             ("Apache-2.0", standard("Apache-2.0").split("END OF TERMS")[0])]
    frame = spark.createDataFrame([(i, text) for i, (_, text) in enumerate(docs)], "doc_id long, text string")
    known = spark.createDataFrame(licenses.KNOWN, "license string, text string")
    got = {r.doc_id: r.licenses for r in licenses.find_licenses(frame, known).where("whole_text").collect()}
    assert [(i, name, got.get(i)) for i, (name, _) in enumerate(docs) if got.get(i) != name] == []


def test_quality_on_rows_not_learnt_from(spark, mid_dir, odd_docs):
    docs, labels = read_table(spark, mid_dir, "documents"), read_table(spark, mid_dir, "labels")
    learnt, held = labels.where("doc_id % 3 <> 0"), {r.doc_id: r.quality for r in labels.where("doc_id % 3 = 0").collect()}
    kept = {r.doc_id: r.kept for r in site_quality.judge(docs, learnt, "source", "lang").collect()}
    right = defaultdict(list)
    for doc_id, quality in held.items():
        right[quality].append(kept[doc_id] == bool(quality))
    assert len(kept) == docs.count()
    assert all(sum(r) >= 0.9 * len(r) for r in right.values())
    assert site_quality.judge(odd_docs, labels.limit(0), "source", "lang").count() == len(ODD)
    assert site_quality.judge(odd_docs.limit(0), labels, "source", "lang").count() == 0


def test_sparse_sites_stay_near_the_mean(spark):
    rows = [("big", "a", 0.1)] * 200 + [("small", "a", 0.1)] + [(f"h{i}", "a", 0.9 - i % 5 / 50) for i in range(100)] * 3
    sites = {(r.host, r.path): r for r in site_quality.site_posteriors(
        spark.createDataFrame(rows, "host string, path string, text_quality double")).collect()}
    assert sites["big", "a"].host_quality < sites["small", "a"].host_quality < sites["small", "a"].everywhere
