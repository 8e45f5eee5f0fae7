"""Corpus operators against brute force, exact round trips and held-out labels.

All texts, addresses and card numbers are made up for the tests.
"""

import itertools
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from shopflow.llm import (bpe, components, count_tree, decontamination, exact_dedup, html_text, jaccard_join, pseudonyms, quality,
                          shingles, toxicity, url_filter, warc)
from shopflow.session import new_work_dir

SCHEMA = "doc_id long, text string, size string, node string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def words(rng, n, vocabulary=400):
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n))


def brute_shingles(text):
    found = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if len(found) < 5:
        return {tuple(found)} if found else set()
    return {tuple(found[i:i + 5]) for i in range(len(found) - 4)}


@pytest.fixture(scope="module")
def rows():
    """Originals with edited and exact copies, odd texts, a repeated row, a repeated and a null id."""
    rng = random.Random(5)
    out = []
    for _ in range(12):
        base = words(rng, rng.choice([8, 40, 150, 1200])).split()
        for edits in (0, 0, 1, 2, 5):
            copy = list(base)
            for _ in range(edits):
                copy[rng.randrange(len(copy))] = "changed"
            out.append(" ".join(copy))
    out += [None, "", "  \n", "One two", "one  TWO", "é È", "solo", "x" * 200_000, words(rng, 30_000)]
    table = [(i, text, "a", None) for i, text in enumerate(out)]
    return [*table, table[3], (7, "another text with the id of an earlier row", None, "b"), (None, "no id at all here", None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def test_shingle_sets_have_the_size_of_brute_force(rows):
    texts = [r[1] for r in rows]
    for text, members in zip(texts, shingles.shingle_sets(pa.array(texts)), strict=True):
        assert len(members) == len(brute_shingles(text))


def test_jaccard_groups_equal_all_pairs(docs, rows):
    sets = [brute_shingles(r[1]) for r in rows]
    root = list(range(len(rows)))

    def find(i):
        return i if root[i] == i else find(root[i])

    for i, j in itertools.combinations(range(len(rows)), 2):
        if sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
            root[find(i)] = find(j)
    expected = []
    for i, r in enumerate(rows):
        ids = [rows[j][0] for j in range(len(rows)) if find(j) == find(i) and rows[j][0] is not None]
        expected.append((r[0], len(sets[i]), min(ids, default=None)))
    got = [tuple(r)[:3] for r in jaccard_join.jaccard_groups(docs).collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)


def test_count_trees_keep_every_similar_pair():
    rng = np.random.default_rng(3)
    sets = []
    for size in rng.integers(5, 3000, 60):
        base = np.unique(rng.integers(0, 1 << 63, size, dtype=np.uint64) * np.uint64(2))
        sets += [base, np.unique(np.concatenate([base[: int(len(base) * 0.95)], rng.integers(0, 1 << 63, 3, dtype=np.uint64)]))]
    counts = [count_tree.unpack_counts(count_tree.pack_counts(count_tree.group_counts(s))) for s in sets]
    found = {(at[i], at[j]) for at, tree in count_tree.count_trees(counts, 80) for i in range(len(at)) for j in tree.partners(i)}
    for i, j in itertools.permutations(range(len(sets)), 2):
        shared = len(np.intersect1d(sets[i], sets[j]))
        if 100 * shared >= 80 * (len(sets[i]) + len(sets[j]) - shared):
            assert (i, j) in found


def test_components_of_a_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)]
    got = {r.node: r.root for r in components.components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 140)}}


def test_contained_items_equal_brute_force(spark, docs, rows):
    long = rows[-4][1].split()
    items = [(0, " ".join(long[500:540])), (1, " ".join([*long[900:930], "other", "words"])), (2, " ".join([*long[50:60], *["no"] * 9])),
             (3, "one two"), (4, None), (5, ""), (0, " ".join(long[500:540]))]
    expected = set()
    for item, text in items:
        wanted = brute_shingles(text)
        expected |= {(r[0], item) for r in rows if wanted and 100 * len(wanted & brute_shingles(r[1])) >= 80 * len(wanted)}
    table = spark.createDataFrame(items, "item_id long, text string")
    got = [(r.doc_id, r.item_id) for r in decontamination.contained_items(docs, table).collect()]
    assert len(expected) >= 3 and set(got) == expected and len(got) == len(expected)
    assert decontamination.contained_items(docs, table.limit(0)).count() == 0


def test_one_document_may_hold_very_many_items(spark):
    items = [(i, " ".join(f"q{i}w{j}" for j in range(60))) for i in range(3000)]
    docs = spark.createDataFrame([(1, " and ".join(t for _, t in items)), (2, items[7][1]), (3, "none of them")], "doc_id int, text string")
    got = decontamination.contained_items(docs, spark.createDataFrame(items, "item_id int, text string")).collect()
    assert sorted((r.doc_id, r.item_id, r.shared) for r in got) == [(1, i, 56) for i in range(3000)] + [(2, 7, 56)]


def test_contained_items_are_found_in_capitals_of_any_script(spark):
    item = "die größte straße führt über den fluß nach ΟΔΟΣ é è"
    texts = spark.createDataFrame([(1, f"x {item.upper()} y"), (2, f"x {item.lower()} y"), (3, "x y")], "doc_id int, text string")
    got = decontamination.contained_items(texts, spark.createDataFrame([(1, item)], "item_id int, text string"))
    assert sorted(r.doc_id for r in got.collect()) == [1, 2]


def test_items_of_few_words_are_found_inside_longer_texts(spark):
    texts = ["a b c d e f g", "x b  C y", "b c", "c b a", "c", "d e f g", "", "f g a b c d"]
    items = ["b c", "c", "d e f g", "f g a", " "]
    expected = {(i, j) for i, t in enumerate(texts) for j, item in enumerate(items)
                if item.strip() and f" {item} " in f" {' '.join(t.lower().split())} "}
    got = decontamination.contained_items(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string"),
                                          spark.createDataFrame(list(enumerate(items)), "item_id int, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in got} == expected and len(got) == len(expected)


@pytest.mark.parametrize("keep", ["smallest", "largest"])
def test_exact_groups_with_and_without_collisions(spark, docs, rows, keep):
    from pyspark.sql import functions as F
    groups = {}
    for r in rows:
        groups.setdefault(r[1] or "", []).append(r[0])
    pick = min if keep == "smallest" else max
    expected = []
    for r in rows:
        ids = groups[r[1] or ""]
        stays = pick((i for i in ids if i is not None), default=None)
        expected.append((r[0], stays, len(ids), r[0] == stays))
    for digest in (F.md5, lambda text: F.substring(F.md5(text), 1, 1)):
        got = [tuple(r)[:4] for r in exact_dedup.exact_groups(docs, keep=keep, digest=digest).collect()]
        assert sorted(got, key=str) == sorted(expected, key=str)


def test_tokens_equal_the_library(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    from tokenizers import Tokenizer
    plain, rng = Tokenizer.from_file(path), random.Random(2)
    texts = [None, "", "It's DON'T  a\nb\tc 123", "ΑΣ J̌J̌ ́a", "a<|endoftext|>b", "a" * 9001, "é" * 5000 + "!" * 5000]
    texts += ["".join(rng.choice("theinganrst") for _ in range(rng.randrange(4097, 20_000))) for _ in range(8)]
    rows = bpe.encode_and_decode(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string"), path).collect()
    for r in rows:
        ids = plain.encode(texts[r.doc_id] or "", add_special_tokens=False).ids
        assert np.frombuffer(r.token_ids, "<u4").tolist() == ids
        assert r.decoded == plain.decode(ids, skip_special_tokens=False)


def test_archives_give_back_every_page(spark):
    pages = [(1, "http://a/ b", "<p>one</p>"), (2, None, "<p>one</p>"), (3, "u", None), (-4, "u", ""), (None, "u", "<p>lone</p>"),
             (6, "u", warc.SEPARATOR * 50), (7, "u", "é" * 300_000), (7, "u", "é" * 300_000)]
    path = f"{new_work_dir(spark, 'warc-test')}/archives"
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), path)
    got = warc.read_archives(spark, path).collect()
    assert sorted(((r.page_id, r.record_type, r.refers_to, r.payload_bytes) for r in got), key=str) == sorted(
        [(1, "revisit", 2, 10), (2, "response", None, 10), (3, "response", None, 0), (-4, "revisit", 3, 0), (None, "response", None, 11),
         (6, "response", None, 400), (7, "response", None, 600_000), (7, "response", None, 600_000)], key=str)
    text = {i: (html or "").encode() for i, _, html in pages}
    assert all(r.payload == text[r.page_id] for r in got if r.payload is not None)


def test_url_rules_take_the_longest_fitting_one(spark):
    rules = [("block", "net/"), ("allow", "example.net/en/"), ("block", "a.example.net/en/x"), ("allow", "org/fr/"), ("allow", None)]
    urls = {"http://A.example.net/en/xy?q": ("a.example.net/en/x", "block"), "http://b.example.net/en/": ("example.net/en/", "allow"),
            "http://notexample.net/en/": ("net/", "block"), "http://x.org/fr/": ("org/fr/", "allow"), "http://x.org/de/": (None, "allow"),
            "http://net": (None, "allow"), "no scheme": (None, "allow"), None: (None, "allow"), "": (None, "allow")}
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id int, url string")
    got = url_filter.judge_urls(pages, spark.createDataFrame(rules, "action string, rule string")).collect()
    assert {r.page_id: (r.rule, r.verdict) for r in got} == dict(enumerate(urls.values()))


def test_hosts_of_one_site_are_swept_in_many_parts(spark, monkeypatch):
    from pyspark.sql import functions as F
    sweep = url_filter._sweep

    def sweep_and_tell_task(frames):
        from pyspark import TaskContext
        for frame in sweep(frames):
            yield frame.assign(rules=[[{**r, "action": str(TaskContext.get().partitionId())} for r in rules] for rules in frame["rules"]])

    rules = spark.createDataFrame([("block", "net/"), ("allow", "example.net/en/"), ("block", "h7.example.net/en/")], "action string, rule string")
    pages = spark.range(2000).select(F.col("id").alias("page_id"), F.format_string("http://h%d.example.net/%s", F.col("id"), F.when(
        F.col("id") % 2 == 1, "en/").otherwise("de/")).alias("url"))
    got = {r.page_id: (r.rule, r.verdict) for r in url_filter.judge_urls(pages, rules).collect()}
    assert got == {i: ("h7.example.net/en/", "block") if i == 7 else ("example.net/en/", "allow") if i % 2 else ("net/", "block") for i in range(2000)}
    monkeypatch.setattr(url_filter, "_sweep", sweep_and_tell_task)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        assert url_filter.judge_urls(pages, rules).select("verdict").distinct().count() > 4
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_minimum_cut_equals_all_labellings():
    rng = random.Random(3)
    for _ in range(300):
        n = rng.randint(1, 7)
        odds = [rng.choice([-2, -1, -0.5, 0.3, 1, 1.5]) for _ in range(n)]
        edges = [(i, j, rng.choice([0.2, 0.7, 1.1])) for i in range(n) for j in range(i) if rng.random() < 0.5]

        def cost(label, odds=odds, edges=edges):
            return (sum(abs(o) for o, x in zip(odds, label, strict=True) if (o > 0) != x)
                    + sum(w for i, j, w in edges if label[i] != label[j]))

        best = min(map(cost, itertools.product([True, False], repeat=n)))
        assert cost(html_text.minimum_cut(odds, edges)) == pytest.approx(best)


def test_main_text_leaves_out_boilerplate():
    page = """<html><head><title>T</title></head><body><nav><a href=/>Home</a></nav><div class="cookie-notice">We use cookies here.</div>
      <article><h1>Title &amp; more</h1><p>First   para.<br>Same block.<div class=ad>Buy this now!</div><p>OK.</p>
      <section id=comments><p>Great post, thanks for this.</p></section></article><footer>&copy; 2026</footer>"""
    assert html_text.main_text(page) == "Title & more\nFirst para. Same block.\nOK."
    assert [html_text.main_text(x) for x in (None, "", "<script>x</script>", "<")] == ["", "", "", html_text.main_text("<")]


def test_layout_names_do_not_mark_the_page_as_boilerplate():
    text = "A sentence of the article. " * 10
    for page in ("<body class='single-post no-sidebar'><article>{}</article>", "<html class=nav-open><body class=fixed-header><article>{}</article>",
                 "<div class='wrap has-sidebar header-fixed'><article>{}</article></div>", "<main id=search class=widget>{}</main>",
                 "<article class='post legal'>{}</article>"):
        assert html_text.main_text(page.format(f"<p>{text}</p>")) == text.strip()
    page = f"<article><p>{text}</p><article class=comment><p>Great post, thanks for this.</p></article></article><div class='no-print sidebar'><p>{text}</p></div>"
    assert html_text.main_text(page) == text.strip()


def test_hidden_elements_without_end_tag_do_not_hide_the_page():
    text = "A sentence of the article. " * 10
    for before in ("<datalist><option value=a><option value=b>B</datalist>", "<select><optgroup><option>A<option>B</select>",
                   "<div><option>A<option>B</div>", "<option>A", "<head><title>T</title><meta charset=utf-8><noframes>N</noframes>",
                   "<head><noscript><img src=x></noscript><script>x</script>"):
        assert html_text.main_text(f"{before}<article><p>{text}</p></article>") == text.strip()
    assert html_text.main_text(f"<head><title>T</title>{text}") == text.strip()


def test_formulas_stay_in_their_sentence():
    formula = ("<math><semantics><mrow><mi>E</mi><mo>=</mo><mi>m</mi></mrow><annotation encoding=application/x-tex>E=m</annotation>"
               "<annotation-xml encoding=MathML-Content><ci>E</ci></annotation-xml></semantics></math>")
    assert html_text.main_text(f"<article><p>We know that {formula} holds.</p></article>") == "We know that E=m holds."


def test_pseudonyms_keep_format_and_links(spark):
    texts = ["card 4337 1665 9846 4399, mail ab.42@mail.example.com", "4337166598464399 on 2026-03-02 from 70.1.2.3.", "4337166598464398 999.1.1.1",
             None, "", "IBAN DE89370400440532013000, +1 (988) 555-2485"]
    got = {r.doc_id: r for r in pseudonyms.pseudonymize(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string"), "k").collect()}
    card = re.search(r"\d{4}( \d{4}){3}", got[0].text)[0]
    assert card.replace(" ", "") == got[1].text[:16] != texts[1][:16]
    assert [got[i].n_replaced for i in range(6)] == [2, 3, 0, 0, 0, 2]
    assert (got[2].text, got[3].text, got[4].text) == (texts[2], None, "")
    assert re.fullmatch(r"\d{16} on \d{4}-\d\d-\d\d from \d+\.\d+\.\d+\.\d+\.", got[1].text)


def test_cards_are_found_beside_other_digits(spark):
    texts = {"4111 1111 1111 1111 12/25": 1, "4111111111111111 123": 1, "415-555-1234 415-555-9876": 2, "in 2024 4111-1111-1111-1111 2025": 1,
             "3782 822463 10005 1234": 1, "41111111 11111111": 1, "4111 1111 1111 1112 415-555-1234": 1, "4111 1111 1111 1112": 0}
    got = pseudonyms.pseudonymize(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string"), "k").collect()
    assert {r.doc_id: r.n_replaced for r in got} == dict(enumerate(texts.values()))
    text = {r.doc_id: r.text for r in got}
    card = text[1][:16]
    assert text[0] == " ".join(re.findall("....", card)) + " 12/25" and text[1] == card + " 123" and card != "4111111111111111"
    assert text[3] == "in 2024 " + "-".join(re.findall("....", card)) + " 2025" and text[5] == f"{card[:8]} {card[8:]}"


def test_grouped_ibans_and_month_first_dates_are_found(spark):
    texts = ["DE89 3704 0044 0532 0130 00 BIC", "DE89370400440532013000", "BE68 5390 0754 7034 BIC", "born 12/25/1980.", "25/12/1980", "13/13/1980"]
    got = pseudonyms.pseudonymize(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string"), "k").orderBy("doc_id").collect()
    assert [r.n_replaced for r in got] == [1, 1, 1, 1, 1, 0]
    assert got[0].text.replace(" ", "") == got[1].text + "BIC" and got[1].text != texts[1]
    assert re.fullmatch(r"BE\d\d( \d{4}){3} BIC", got[2].text) and got[2].text != texts[2]


def test_month_first_dates_are_one_to_one(spark):
    from pyspark.sql import functions as F
    days = spark.range(146_097).select(F.date_add(F.lit("1800-01-01").cast("date"), F.col("id").cast("int")).alias("day")).where("day(day) > 12")
    new = days.select(pseudonyms.pseudonym(F.date_format("day", "MM/dd/yyyy"), "k").alias("new"))
    assert new.where("int(substring(new, 4, 2)) > 12").distinct().count() == days.count() == 88_497


def test_number_pseudonyms_are_one_to_one(spark):
    from pyspark.sql import functions as F
    numbers = spark.range(5 * 7).select(pseudonyms.permute_number(F.col("id"), (5, 7), "k").alias("n"))
    assert sorted(r.n for r in numbers.collect()) == list(range(35))
    codes = spark.range(1000).select(pseudonyms.permute_symbols(F.lpad(F.col("id").cast("string"), 3, "0"), pseudonyms.DIGITS, "k").alias("c"))
    assert codes.distinct().count() == 1000


def test_classifiers_find_held_out_labels():
    rng = random.Random(1)
    plain = [words(rng, 60) for _ in range(240)]
    toxic = [f"{t} you {rng.choice(['stupid', 'worthless'])} fool {words(rng, 40)}" for t in plain[:120]]
    model = toxicity.fit(toxic[:100] + plain[120:220], np.repeat([1, 0], 100), 0.5)
    assert np.mean([model.score(t) > 0.5 for t in toxic[100:]]) >= 0.9 and np.mean([model.score(t) > 0.5 for t in plain[220:]]) <= 0.1
    assert model.score(words(rng, 30) + " you stupidd fool") > model.score(words(rng, 32))
    shouted = [" !! ".join(t.upper().split()) for t in plain[:120]]
    mixed = [t for pair in zip(plain[120:220], shouted[:100], strict=True) for t in (pair[0], pair[0], pair[1], pair[1])]
    judge = quality.fit(mixed, np.tile([1, 1, 0, 0], 100), 0.5)
    assert all(judge.score(t) >= 0.5 for t in plain[220:]) and all(judge.score(t) < 0.5 for t in shouted[100:])
    assert all(0 <= m.score(t) <= 1 for m in (model, judge) for t in (None, "", " ", "x" * 200_000))


def test_packed_group_counts_come_back_unchanged():
    for most in (1, 15, 16, 255, 256, 70_000):
        counts = np.arange(64, dtype=np.int32) % most
        counts[5] = most
        packed = count_tree.pack_counts(counts)
        assert np.array_equal(count_tree.unpack_counts(packed), counts)
    assert len(count_tree.pack_counts(np.full(64, 15, np.int32))) == 33


def test_toxicity_of_long_texts_does_not_depend_on_pieces(monkeypatch):
    rng = random.Random(4)
    text = words(rng, 3000) + " " + "x" * 9000 + "   " + " ".join(["same"] * 50) + " you stupid fool " + words(rng, 500)
    model = toxicity.ToxicityModel(np.random.default_rng(1).normal(0, 1, 1 << toxicity.BUCKETS_LOG2).astype(np.float32), 0.0)
    model.weights[0] = 0
    whole = np.concatenate([model.passages(p) for p in toxicity.pieces(text)])
    monkeypatch.setattr(toxicity, "PIECE_CHARS", 700)
    parts = toxicity.pieces(text)
    assert len(parts) > 10 and "".join(parts) == text
    # Only a word's neighbours across a cut are unseen, and there is white space on both sides.
    assert np.allclose(np.concatenate([model.passages(p) for p in parts]), whole, atol=1e-4)


def test_threshold_lies_between_separable_texts():
    odds, toxic = np.array([-3.0, -2.0, -1.0, 2.0, 4.0]), np.array([0, 0, 0, 1, 1])
    assert toxicity.separating_odds(odds, toxic) == 0.5
    assert toxicity.separating_odds(np.array([-3.0, 1.0, 0.5, 2.0]), np.array([0, 0, 1, 1])) == 1.5


def test_short_blocks_follow_their_surroundings():
    text = "A sentence of the main text, which goes on for a while. " * 4
    page = f"""<div><div><a href=/>Home</a></div><div>New</div><div><a href=/x>All offers</a></div></div>
      <div><p>{text}</p><p>Why</p><p>{text}</p><p>Salt</p><p>oil</p><p>{text}</p></div>"""
    assert html_text.main_text(page) == "\n".join([text.strip(), "Why", text.strip(), "Salt", "oil", text.strip()])
    parser = html_text.BlockParser()
    parser.feed(page)
    odds = {b.text(): html_text.content_odds(b, b.text()) for b in parser.blocks if b.text()}
    # By themselves these four look alike: only the cut tells that three belong to the main text.
    assert all(odds[t] < 0 for t in ("Why", "Salt", "oil", "New"))


def test_values_in_long_texts_are_found_wherever_segments_end(spark):
    values = ["4111 1111 1111 1111", "DE89 3704 0044 0532 0130 00", "+1 (988) 555-2485", "ab.42@mail.example.com", "2026-03-02", "70.1.2.3"]
    rng = random.Random(9)
    texts = ["".join(f"{words(rng, n)} {v}{end}" for n in range(1, 60) for v, end in zip(values, [" ", ", ", "\n", "; ", ". ", " and "], strict=True)),
             "\n".join("\t".join(str(rng.randrange(10_000)) for _ in range(20)) for _ in range(2500))]
    got = pseudonyms.pseudonymize(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string"), "k").orderBy("doc_id").collect()
    assert got[0].n_replaced == 59 * len(values) and not any(v in got[0].text for v in values)
    assert re.sub("[0-9A-Za-z]+", "x", got[0].text) == re.sub("[0-9A-Za-z]+", "x", texts[0])
    assert (got[1].text, got[1].n_replaced) == (texts[1], 0)
