"""Corpus operators against brute force, exact round trips and held-out accuracy. All texts here are made up."""

from __future__ import annotations

import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

import corpus_pipeline
from riskloom.llm import decontamination, html_text, languages, near_duplicates, personal_data, quality, secret_scan, sentencepiece, shards, token_counts

WORDS = "river stone lamp cloud window paper garden silver market bridge winter candle forest signal harbor meadow thunder copper velvet anchor".split()
LONG = " ".join(WORDS[i % 20] + str(i) for i in range(30_000))
ODD = [(1, None), (2, ""), (3, " \n\t "), (4, "one two"), (4, "one two"), (None, "lamp cloud river stone paper"), (5, LONG)]


def documents(spark, rows):
    """Documents with extra columns whose names operators use themselves."""
    return spark.createDataFrame([(i, t, "en", "x", None, 0) for i, t in rows], "doc_id long, text string, lang string, spans string, shard string, key int")


def prose(rng, n):
    return " ".join(rng.choice(WORDS) for _ in range(n))


def test_pattern_spans_equal_plain_expressions():
    rng = random.Random(1)
    parts = ["a", "@", "b.c", "1", "255", "256", ".", "-", " ", "+", "(", "4111111111111111", "99", "é", "\n", "x.com", "1.2.3"]
    for _ in range(3000):
        t = "".join(rng.choice(parts) for _ in range(rng.randint(0, 18)))
        want = {("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", t)}
        want |= {("ip", *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", t) if all(int(p) < 256 for p in m[0].split("."))}
        assert {s[:3] for s in personal_data.pattern_spans(t) if s[0] in ("email", "ip")} == want


def test_personal_data_adds_other_spellings(spark):
    rows = [(i, f"call +1 ({200 + i}) 555-01{i:02d} or write joe{i}@mail.example.com today") for i in range(60)]
    rows += [(100, "ring (212) 555-0143 at noon"), (101, "on 2024-01-05 we sold 12 lamps"), *ODD]
    found = {r.doc_id: r.spans for r in personal_data.personal_data(documents(spark, rows)).collect()}
    assert len(found[7]) == 2 and all(s.base for s in found[7])
    assert [(s.kind, s.base) for s in found[100]] == [("phone", False)]
    assert found[101] == [] and found[1] == [] and found[2] == []


def test_secrets_near_keywords_and_checksums(spark):
    part = "a1B2c3D4e5F6g7H8i9J0k1L2m3N4o5"  # not a real token
    good = f"ghp_{part}{secret_scan.checksum(part)}"
    rows = [(10, f"İ PassWord = 'abcdef1' x"), (11, good), (12, good[:-1] + ("0" if good[-1] != "0" else "1")), (13, "AKIA" + "A" * 16), (14, "token: abc"), *ODD]
    docs = documents(spark, rows)
    found = {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans] for r in secret_scan.secrets(docs).collect()}
    assert found[10] == [("assign", 2, 21)] and found[11] == [("checked_token", 0, 40)] and found[12] == []
    assert found[13] == [("access", 0, 20)] and found[14] == [] and found[1] == []
    clean = {r.doc_id: r.text for r in secret_scan.without_secrets(docs).collect()}
    assert clean[11] == "[secret]" and clean[1] is None and clean[5] == LONG


def test_near_duplicates_equal_brute_force(spark):
    rng = random.Random(5)
    rows = list(ODD)
    for g in range(12):
        words = prose(rng, 80).split()
        for k in range(9):
            rows.append((100 * (g + 1) + k, " ".join(words)))
            words[rng.randrange(len(words))] = rng.choice(WORDS) + "x"  # each copy changes a word of the one before
    got = near_duplicates.near_duplicates(documents(spark, rows)).collect()
    sets = []
    for _, t in rows:
        w = (t or "").lower().split()
        sets.append({tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    root = list(range(len(rows)))
    for _ in rows:
        for i, a in enumerate(sets):
            for j in range(i):
                if a and sets[j] and 100 * len(a & sets[j]) >= 85 * len(a | sets[j]):
                    root[i] = root[j] = min(root[i], root[j])
    least = {r: min((rows[i][0] for i in range(len(rows)) if root[i] == r and rows[i][0] is not None), default=None) for r in root}
    want = sorted((str(rows[i][0]), len(sets[i]), str(least[root[i]])) for i in range(len(rows)))
    assert sorted((str(r.doc_id), r.n_shingles, str(r.component_id)) for r in got) == want
    kept = near_duplicates.without_near_duplicates(documents(spark, rows)).collect()
    assert len(kept) == len({root[i] for i in range(len(rows)) if sets[i]}) + 3


def test_pipeline_drops_copies_from_four_fifths_on(spark):
    words = [f"w{i}" for i in range(55)]
    near = [*words[:25], "other", *words[26:]]  # 46 of 56 runs of five words are shared
    docs = documents(spark, [(1, " ".join(words)), (2, " ".join(near))])
    assert [r.doc_id for r in corpus_pipeline.one_of_each(spark, docs, "").collect()] == [1]
    assert near_duplicates.without_near_duplicates(docs).count() == 2
    assert (near_duplicates.band_rows(85), near_duplicates.band_rows(80)) == (6, 5)


def test_benchmark_items_with_edits(spark):
    rng = random.Random(7)
    item = prose(rng, 25)
    edited = item.replace("a", "e", 2).upper().replace(" ", "\n", 3)
    items = spark.createDataFrame([(1, item), (2, None), (None, "x" * 50), (3, "short")], "item_id long, text string")
    docs = documents(spark, [(20, f"intro {item} end"), (21, f"intro {edited} end"), (22, prose(rng, 200)), *ODD])
    found = {r.doc_id: (r.item_id, r.edits) for r in decontamination.benchmark_matches(docs, items).collect()}
    assert found == {20: (1, 0), 21: (1, 2)}
    assert decontamination.without_benchmark(docs, items).count() == docs.count() - 2
    assert decontamination.benchmark_matches(docs, items.limit(0)).count() == 0


def fewest_edits(item, text):
    """Edits between ``item`` and the part of ``text`` that is closest to it, by the plain table."""
    row = [0] * (len(text) + 1)
    for i, c in enumerate(item, 1):
        last, row[0] = row[:], i
        for j, d in enumerate(text, 1):
            row[j] = min(last[j] + 1, row[j - 1] + 1, last[j - 1] + (c != d))
    return min(row)


def test_benchmark_search_finds_every_item_within_its_budget():
    rng = random.Random(8)
    hits = 0
    for _ in range(300):
        blocks = ["".join(rng.choices("abcd", k=12)) for _ in range(3)]
        item = "".join(rng.choices(blocks, k=4))  # pieces repeat, so hits point to several starts
        budget = decontamination.edit_budget(item)
        near = list(item)
        for _ in range(rng.randint(0, budget + 2)):
            at = rng.randrange(len(near))
            near[at : at + 1] = rng.choice([[], ["x"], [near[at], "x"]])
        text = "".join([*rng.choices(blocks, k=rng.randint(0, 3)), "".join(rng.choices("xyz", k=rng.randint(0, 9))), *near, *rng.choices(blocks, k=2)])
        want = fewest_edits(item, text) <= budget
        found = decontamination.searcher([(1, item)])(text)
        assert bool(found) == want
        assert all(fewest_edits(item, text[a:b]) == edits <= budget for _, a, b, edits in found)
        hits += want
    assert 50 < hits < 300


def test_languages_on_held_out_texts(spark):
    rng = random.Random(3)
    syllables = {"aa": ["ka", "to", "mi", "ra"], "bb": ["sch", "ung", "er", "ei"]}
    rows = [(i, " ".join("".join(rng.choices(syllables[lang], k=3)) for _ in range(30)), lang) for i, lang in enumerate(["aa", "bb"] * 60)]
    rows += [(500, None, "aa"), (501, "12 34", "aa"), (502, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = {r.doc_id: r for r in languages.document_languages(docs).collect()}
    assert all(got[i].lang_pred == lang and not got[i].rejected for i, _, lang in rows[:120])
    assert all((got[i].lang_pred, got[i].score) == ("und", 0.0) for i in (500, 501, 502))
    assert languages.document_languages(docs.limit(0)).count() == 0


def test_sentencepiece_equals_the_reference_encoder(spark):
    import sentencepiece as library

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model, other = sentencepiece.load_model(path), library.SentencePieceProcessor(model_file=path)
    rng = random.Random(2)
    parts = ["a", "b", "th", "e", " ", "  ", "é", "ing", "\n", "漢", "🙂", "0", "00", ".", "aaa", "==", "²."]
    for _ in range(3000):
        text = "".join(rng.choice(parts) for _ in range(rng.randint(0, 25)))
        ids = model.encoder.encode(text)
        assert ids == other.encode(text) and sentencepiece.decode_ids(model, ids) == text
    rows = sentencepiece.encode_documents(documents(spark, ODD), path).collect()
    assert len(rows) == len(ODD) and all(r.round_trip and r.n_tokens == len(r.token_ids) for r in rows)


def test_unigram_pieces_give_the_best_score():
    pieces = {"<unk>": 0.0, "▁": -2.0, "a": -3.0, "b": -3.0, "ab": -4.0, "▁a": -3.5, "ba": -5.0, "▁ab": -7.5}
    model = sentencepiece.PieceModel(tuple(pieces), tuple(pieces.values()), (2, *[1] * 7), sentencepiece.UNIGRAM, True)

    def best(text):
        return 0.0 if not text else max(pieces[text[:n]] + best(text[n:]) for n in range(1, len(text) + 1) if text[:n] in pieces)

    for text in ("ab", "abab", "baab", "aabba"):
        ids = model.encoder.encode(text)
        assert sum(model.scores[i] for i in ids) == pytest.approx(best("▁" + text)) and sentencepiece.decode_ids(model, ids) == text


def test_length_histogram(spark):
    lengths = [0, 0, 3, 5, 5, 1500, 4000]
    rows = {r.n_tokens: r for r in token_counts.length_histogram(spark.createDataFrame([(n,) for n in lengths], "n_tokens long")).collect()}
    for limit, r in rows.items():
        assert r.total_cut == sum(min(n, limit) for n in lengths) and r.docs_over == sum(n > limit for n in lengths)
        assert r.n_docs == lengths.count(limit) and r.total == sum(lengths)
    assert token_counts.length_histogram(spark.createDataFrame([], "n_tokens long")).count() == 0


def test_shards_hold_all_rows_evenly(spark):
    rows = [(i % 50, f"text {i % 3}") for i in range(1001)] + ODD
    got = shards.shuffled(documents(spark, rows), bucket_bytes=2000).select("record.doc_id", "record.text", "shard", "slot").collect()
    assert sorted(map(str, ((r.doc_id, r.text) for r in got))) == sorted(map(str, rows))
    slots = [sorted(r.slot for r in got if r.shard == s) for s in range(8)]
    assert all(s == list(range(len(s))) for s in slots) and max(map(len, slots)) - min(map(len, slots)) <= 1
    assert shards.shuffled(documents(spark, [])).count() == 0


def test_quality_rules_equal_plain_python(spark):
    rng = random.Random(4)
    good = [(300 + i, prose(rng, 60)) for i in range(40)]
    bad = [(100 + i, " ".join(rng.choice(["zzq", "qqz", "xxj"]) + str(rng.randrange(9)) for _ in range(60))) for i in range(5)]
    rows = good + bad + ODD + [(200, "a b c d e f g a b c d e\nsame line\nsame line\n# $")]
    labels = spark.createDataFrame([(300 + i, 1, 0) for i in range(40)] + [(None, 1, None)], "doc_id long, quality int, toxic int")
    got = quality.quality(documents(spark, rows), labels).collect()
    by = {r.doc_id: r for r in got}
    for i, t in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", t or "")
        windows = [tuple(words[k : k + 5]) for k in range(len(words) - 4)]
        inside = {k + j for k, w in enumerate(windows) if len(words) < 1000 and windows.count(w) > 1 for j in range(5)}
        assert (by[i].n_words, by[i].word_chars, by[i].n_repeat_words) == (len(words), sum(map(len, words)), len(inside))
    assert by[200].n_dup_lines == 1 and by[200].n_symbols == 2
    assert all(by[i].kept for i, _ in good) and not any(by[i].kept for i, _ in bad)
    unlabelled = quality.quality(documents(spark, rows), labels.limit(0)).collect()
    assert all(r.kept != r.base_failed for r in unlabelled)
    assert quality.quality(documents(spark, []), labels).count() == 0


def test_every_trusted_text_counts_for_quality(spark):
    # Texts made up for the test. The last ids by hash have words that no other text has.
    place = F.row_number().over(Window.orderBy(F.xxhash64("id"), "id"))
    text = lambda name: F.lit(" ".join(f"{name}{i}" for i in range(12)))
    docs = spark.range(20500).select(F.col("id").alias("doc_id"), F.when(place <= 20000, text("usual")).otherwise(text("other")).alias("text"))
    labels = docs.select("doc_id", F.lit(1).alias("quality"), F.lit(0).alias("toxic"))
    assert quality.quality(docs, labels).where("NOT kept").count() == 0


def test_main_text_keeps_the_article(spark):
    page = "<html><body><nav>Menu</nav><div class='ad'>Buy</div><article><h1>T{0}</h1><p>One &amp; <b>tw</b>o {0}<p>Share this</article><div id=comments>No</div><footer>f"
    rows = [(i, f"http://h.example.com/{i}", page.format(i)) for i in range(12)]
    rows += [(50, None, None), (51, "bad", ""), (52, "http://x/", "<p>plain <script>var a = '</p>'</script>text"), (53, "http://x/", "<div>" * 3000 + "deep")]
    got = {r.page_id: r.text for r in html_text.extract(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got[3] == "T3 One & two 3"
    assert (got[50], got[51], got[52], got[53]) == ("", "", "plain text", "deep")


def test_main_text_drops_what_pages_share(spark):
    page = "<body><div>Home News</div><h1>Title {0}</h1>{1}<p>Share this<div>About us</div>"
    rows = [(i, f"http://few.example.com/{i}", page.format(i, "".join(f"<p>Part {k} of {i}" for k in range(i + 1)))) for i in range(4)]
    rows += [(10 + i, f"http://two.example.com/{i}", page.format(i, "")) for i in range(2)]
    got = {r.page_id: r.text for r in html_text.extract(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert [got[i] for i in range(4)] == [" ".join([f"Title {i}", *(f"Part {k} of {i}" for k in range(i + 1))]) for i in range(4)]
    assert got[10] == "Home News Title 0 Share this About us"


def test_tree_matching():
    a = ("body", ("div", ("p",)), ("ul",), ("div",))
    b = ("body", ("div", ("p",), ("a",)), ("div",))
    assert html_text.match(a, b)[0] == 4
    assert html_text.match(a, ("head",)) == (0, ())


def test_language_chances_sum_to_one(spark):
    texts = spark.createDataFrame([("abab abba baab", "x"), ("abca cabac bcab", "y")], "text string, lang string")
    models = languages.learn(texts)
    for k, letters in enumerate(("ab ", "abc ")):
        for before in ("aba", "  b", "cac", "zzz"):
            # One unseen letter stands for all others.
            losses = [models.losses(np.array([ord(c) for c in before + last], np.uint16))[0, k] for last in letters + "q"]
            assert np.exp(-np.array(losses)).sum() == pytest.approx(1, abs=1e-4)


def test_language_limits_come_from_all_texts(spark):
    rng = random.Random(12)
    texts = [" ".join("".join(rng.choices("abcdefg", k=rng.randint(1, 6))) for _ in range(rng.randint(2, 30))) for _ in range(601)]
    models = languages.learn(spark.createDataFrame([(t, "x") for t in texts], "text string, lang string"))
    loss, n = models.read(texts, languages._letters())
    assert models.mean[0] == pytest.approx(np.median(loss[:, 0]), abs=1e-7)
    excess = models.excess(loss[:, 0], n, 0)
    assert models.limit[0] == pytest.approx(languages.MARGIN * max(1.0, np.quantile(excess, 1 - 1 / languages.USUAL)), abs=1e-5)


def test_pipeline_handles_odd_documents(spark, tmp_path):
    rng = random.Random(31)
    secret = "password = hunter2hunter2"  # not a real password
    item = " ".join(f"question{i}" for i in range(12))
    rows = [(i, prose(rng, 60), "en") for i in range(40)]
    rows += [(100, rows[3][1], "en"), (101, prose(rng, 50) + " " + secret, "en"), (102, prose(rng, 30) + " " + item + " " + prose(rng, 30), "en")]
    rows += [(103, None, None), (104, "", "en"), (105, "12 34 56", None), (None, prose(rng, 70), None)]
    docs = spark.createDataFrame([(*r, "web", None, 5, "x") for r in rows], "doc_id long, text string, lang string, source string, n_chars long, key int, root string")
    for name, some in (("full", docs), ("empty", docs.limit(0))):
        some.write.parquet(str(tmp_path / name / "documents.parquet"))
        spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(str(tmp_path / name / "benchmark.parquet"))
    got = {r.doc_id: r for r in corpus_pipeline.run(spark, str(tmp_path / "full")).collect()}
    assert set(got) == {*range(40), 101, None} and all(r.round_trip for r in got.values())
    assert corpus_pipeline.run(spark, str(tmp_path / "empty")).count() == 0


def test_pipeline_learns_languages_from_every_labelled_text(spark):
    # Made-up texts. Their ids are those that predictions for measuring accuracy keep from learning.
    ids = [r.doc_id for r in spark.range(200).withColumnRenamed("id", "doc_id").where(languages.held_out()).collect()]
    texts = {"en": "the river runs past the old mill and the green fields", "de": "der Fluss läuft an der alten Mühle und den Feldern vorbei"}
    docs = spark.createDataFrame([(i, texts[lang], lang) for k, i in enumerate(ids) for lang in [("en", "de")[k % 2]]], "doc_id long, text string, lang string")
    assert languages.with_known_language(docs).count() == len(ids)
