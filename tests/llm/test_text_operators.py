"""Text operators against brute force, round trips and held-out accuracy. All texts are made up for the tests."""

import hashlib
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from parcel_audit.llm import decontamination, exact_dedup, line_dedup, main_text, near_duplicates, packing, quality, tokens, toxicity, url_filter
from parcel_audit.llm.components import components

DOCS = "doc_id long, text string, name string, hash string, id string"
ODD = [None, "", " ", "\n\n", "a", "É", "the the the", "x" * 30_000]


def words(n, seed, vocabulary=400):
    pick = random.Random(seed)
    return [f"w{pick.randrange(vocabulary)}" for _ in range(n)]


def frame(spark, texts, ids=None):
    """Documents with extra columns whose names operators might use themselves."""
    ids = range(len(texts)) if ids is None else ids
    return spark.createDataFrame([(i, t, "n", None, "x") for i, t in zip(ids, texts, strict=True)], DOCS).repartition(3)


def test_exact_names_match_equality_even_when_keys_clash(spark):
    base = " ".join(words(3000, 1))
    texts = [*ODD, *ODD, base, base, base + "!", base[:-1], "B" + base[1:], base[:4096], base[:4096] + " "]
    for bits in (128, 4):
        named = exact_dedup.name_documents(frame(spark, texts), block_bytes=512, key_bits=bits).collect()
        groups = {}
        for r in named:
            groups.setdefault((r["blocks"], r["name"]), set()).add(texts[r["document"]["doc_id"]] or "")
        assert len(named) == len(texts)
        assert all(len(g) == 1 for g in groups.values())
        assert len(groups) == len({t or "" for t in texts})


def test_exact_names_are_the_same_in_every_run(spark):
    texts = [*ODD, *[" ".join(words(n, n)) for n in range(1, 600, 40)]]

    def names(documents):
        named = exact_dedup.name_documents(documents)
        return {r["document"]["doc_id"]: (r["blocks"], r["name"]) for r in named.collect()}

    assert names(frame(spark, texts).repartition(1)) == names(frame(spark, texts).repartition(7, "doc_id"))


def test_near_duplicates_match_brute_force(spark):
    texts = list(ODD)
    for seed in range(12):
        base = words(random.Random(seed).choice([6, 40, 300]), seed)
        texts.append(" ".join(base))
        for copy in range(4):
            changed = list(base)
            for _ in range(copy):
                changed[random.Random(seed * 9 + copy).randrange(len(base))] = "new"
            texts.append("  ".join(changed).upper())
    sets = [near_duplicates.shingles(t) for t in texts]
    root = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            both = len(np.intersect1d(a, sets[j]))
            if both and 100 * both >= 80 * (len(a) + len(sets[j]) - both):
                old, new = max(root[i], root[j]), min(root[i], root[j])
                root = [new if r == old else r for r in root]
    got = {r["id"]: (r["n_shingles"], r["component_id"]) for r in near_duplicates.near_duplicates(frame(spark, texts)).collect()}
    assert got == {i: (len(s), root[i]) for i, s in enumerate(sets)}
    kept = near_duplicates.keep_one_of_each(frame(spark, texts))
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(root))
    assert kept.columns == frame(spark, texts).columns


def test_large_groups_are_split_without_losing_links(spark, monkeypatch):
    base = words(60, 5)
    texts = [" ".join([*base, f"tail{i}"]) for i in range(40)]
    monkeypatch.setattr(near_duplicates, "GROUP_ROWS", 7)
    got = near_duplicates.near_duplicates(frame(spark, texts)).collect()
    assert {r["component_id"] for r in got} == {0}


def test_a_passage_in_every_text_does_not_make_all_meet(spark, monkeypatch):
    passage = words(14, 1)
    bases = [words(70, 1000 + i, 5000) for i in range(150)]
    texts = [" ".join([*b[:30], *passage, *b[30:]]) for b in bases]
    texts += [" ".join([*b[:30], *passage, *b[30:-2], "changed", "end"]) for b in bases[:40]]
    texts += [" ".join([*passage, f"tail{i}"]) for i in range(30)]  # little but the passage
    monkeypatch.setattr(near_duplicates, "GROUP_ROWS", 20)
    docs = frame(spark, texts)
    classes = near_duplicates.shingle_classes(docs, "doc_id", "text", near_duplicates.WORDS)
    tasks = {r["id"]: r["count"] for r in near_duplicates._meetings(classes).groupBy("id").count().collect()}
    assert max(tasks.get(i, 0) for i in range(190)) <= near_duplicates.MEETINGS
    got = {r["id"]: r["component_id"] for r in near_duplicates.near_duplicates(docs).collect()}
    assert got == {i: i if i < 150 else i - 150 if i < 190 else 190 for i in range(220)}


def test_components_of_a_long_chain(spark):
    pairs = [(i, i + 1) for i in range(30)] + [(50, 51), (52, 51), (7, 7), (None, 3)]
    found = {r["node"]: r["component"] for r in components(spark.createDataFrame(pairs, "a long, b long")).collect()}
    assert found == {**dict.fromkeys(range(1, 31), 0), 51: 50, 52: 50}


@pytest.mark.parametrize("key_bits", [128, 4])  # with four bits, different chunks clash at first
def test_repeated_passages_stay_once(spark, key_bits):
    passage = " ".join(words(60, 3))
    own = [" ".join(words(50, 100 + i)) for i in range(4)]
    texts = [f"{own[0]}\n{passage}\nshort", f"short\n{passage}\n{own[1]}", passage, f"{own[2]}\nshort", *ODD[:-1]]
    out = {r["doc_id"]: r["text"] for r in line_dedup.remove_repeated_passages(frame(spark, texts), key_bits=key_bits).collect()}
    expected = [texts[0], f"short\n{own[1]}", "", *texts[3:]]
    assert out == dict(enumerate(expected))


def test_no_shared_run_of_short_lines_is_left(spark):
    passages = [[" ".join(words(random.Random(9 * s + k).choice([0, 1, 5, 9, 60]), 70 * s + k)) for k in range(12)] for s in range(8)]
    texts = []
    for i in range(24):  # each passage stands among other lines three times
        around = [" ".join(words(7, 5000 + 10 * i + k)) for k in range(6)]
        texts.append("\n".join([*around[: i % 4], *passages[i % 8], *around[i % 4 :]]))
    texts += ["\n".join(["over and over again"] * 50), *ODD[:-1]]

    def runs(line_lists):
        """All runs of lines that are just long enough, by their places."""
        for d, lines in enumerate(line_lists):
            for a in range(len(lines)):
                for b in range(a + 1, len(lines) + 1):
                    if len("\n".join(lines[a:b])) >= 200:
                        yield d, a, b, tuple(lines[a:b])

    before = [(t or "").split("\n") for t in texts]
    seen, gone = set(), set()
    for d, a, b, run in runs(before):
        if run in seen:
            gone |= {(d, k) for k in range(a, b)}
        seen.add(run)
    out = {r["doc_id"]: r["text"] for r in line_dedup.remove_repeated_passages(frame(spark, texts)).collect()}
    expected = ["\n".join(line for k, line in enumerate(lines) if (d, k) not in gone) for d, lines in enumerate(before)]
    assert {i: t or "" for i, t in out.items()} == dict(enumerate(expected))
    assert {line for t in out.values() for line in (t or "").split("\n")} >= {line for lines in before for line in lines}


def test_long_texts_of_short_lines(spark, monkeypatch):
    passage = "\n".join(str(i) for i in range(1000, 1060))
    lines = [str(i) for i in range(40_000)]
    texts = ["\n".join(lines), "\n".join([*map(str, range(-300, 0)), passage, "end"])]
    left = sorted(map(tuple, line_dedup.remove_repeated_passages(frame(spark, texts)).select("doc_id", "text").collect()))
    assert left == [(0, texts[0]), (1, "\n".join([*map(str, range(-300, 0)), "end"]))]
    # the places of passages don't depend on how many lines are looked at together
    places = frame(spark, [texts[1], "a\n" * 500, "x" * 300]).select("doc_id", line_dedup.chunk_places(F.col("text")).alias("p")).collect()
    monkeypatch.setattr(line_dedup, "LINES_AT_ONCE", 7)
    assert frame(spark, [texts[1], "a\n" * 500, "x" * 300]).select("doc_id", line_dedup.chunk_places(F.col("text")).alias("p")).collect() == places


def test_chunks_are_the_text(spark):
    texts = ["\n".join(" ".join(words(n % 9, n + i)) for n in range(40)) for i in range(5)] + ODD
    cut = line_dedup.cut_into_chunks(frame(spark, texts), "text", "chunks").select("text", "chunks").collect()
    assert all("\n".join(r["chunks"]) == (r["text"] or "") for r in cut)


def test_benchmark_hits_match_brute_force(spark):
    items = [("10", words(25, 1, 30)), ("9", words(10, 2, 30)), ("3", ["short", "Item"]), ("4", []), ("10b", words(25, 1, 30))]
    texts = [" ".join(words(40, 50 + i, 30)) for i in range(4)]
    texts += [f"{texts[0]}, {'-'.join(items[0][1][4:18])}. A SHORT item", " ".join(items[1][1] + items[1][1][:9]), *ODD]
    benchmark = spark.createDataFrame([(i, " ".join(w), 1) for i, w in items] + [("null", None, 1), (None, "x y", 1)], "item_id string, text string, spans int")
    for block_chars in (1 << 20, 100):
        found = decontamination.match_benchmark(frame(spark, texts), benchmark, block_chars=block_chars).collect()
        for r in found:
            own = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), r["text"] or ""))
            hit, names = set(), set()
            for name, item in items:
                item = [w.lower() for w in item]
                width = min(10, len(item))
                windows = {tuple(item[k : k + width]) for k in range(len(item) - width + 1)} if item else set()
                for k in range(len(own) - width + 1):
                    if tuple(own[k : k + width]) in windows:
                        hit |= set(range(k, k + width))
                        names.add(name)
            m = r["matches"]
            assert m["n_words"] == len(own)
            assert {k for s in m["spans"] for k in range(s["start"], s["start"] + s["length"])} == hit
            assert m["items"] == sorted(names)
    assert decontamination.drop_contaminated(frame(spark, texts), benchmark).count() == len(texts) - 2


def test_longest_match_is_sought_in_all_items():
    shared, tail = words(12, 1), [f"t{i}" for i in range(20)]
    items = [("a", " ".join([*shared, "other"])), ("b", " ".join([*shared, *tail])), ("c", " ".join(["x", *shared]))]
    found = decontamination.find_matches([" ".join(["x", *shared, *tail[:9], "end"]), "none"], decontamination.BenchmarkSuffixes(items, 10))
    assert [m[3] for m in found] == [21, 0]


def test_packing_is_a_partition_of_all_tokens(spark):
    encode = tokens.Encoder()
    texts = [" ".join(words(n, n)) for n in (1, 50, 700, 701, 702, 3000)] * 3 + ODD
    pieces = packing.pack(frame(spark, texts)).toPandas()
    for doc, own in pieces.sort_values("start").groupby("doc_id"):
        ids = np.append(encode(texts[doc] or ""), np.uint32(1)).astype("<u4")
        assert own["start"].tolist() == [0, *own["length"].cumsum().tolist()[:-1]]
        assert own["length"].sum() == len(ids) == own["doc_tokens"].iloc[0]
        assert [zlib.crc32(ids[a : a + n].tobytes()) for a, n in zip(own["start"], own["length"], strict=True)] == own["ids_crc32"].tolist()
    for _, own in pieces.sort_values("offset").groupby("sequence_id"):
        assert own["offset"].tolist() == [0, *own["length"].cumsum().tolist()[:-1]]
        assert own["length"].sum() <= 2048
    assert pieces["doc_id"].nunique() == len(texts)


def test_least_squares_recovers_repeats():
    ways = packing.combinations(8)
    histogram = np.array([0, 5, 0, 12, 0, 12, 0, 5, 7])
    used = np.zeros(9)
    for way, n in zip(ways, packing.repeat_counts(histogram, ways), strict=True):
        for length in way[way > 0]:
            used[length] += n
    assert np.allclose(used, histogram, atol=1e-3)


def test_line_counts_add_up_and_ids_are_the_vocabularys():
    tokenizers = pytest.importorskip("tokenizers")
    import os

    whole = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    encoder = tokens.Encoder()
    for text in ["", " " * 1_000_000 + "x\n", "a\n\n\n b", "one two\nthree  \n", "don't <|endoftext|> stop\r\n\té漢字🙂", " ".join(words(200, 4))]:
        assert encoder(text).tolist() == whole.encode(text, add_special_tokens=False).ids
        starts, counts, crossing = tokens.tokens_by_line(text, encoder)
        assert counts.sum() == len(encoder(text))
        assert len(starts) == max(1, len(text.splitlines(keepends=True))) or "\r" in text


def test_url_rules(spark):
    cases = {
        "http://a.net/x": ("net/", "block"),
        "https://WWW.Example.net/en/1?q": ("example.net/en/", "allow"),
        "http://example.net": (None, "allow"),
        "http://notexample.com/de/": (None, "allow"),
        "http://b.example.com/de/z#t": ("example.com/de/", "block"),
        "http://x.org/a.net/": (None, "allow"),
        "ftp://x.org/fr/": ("org/fr/", "allow"),
        "http://my-spam.org/": (None, "block"),
        "http://casino.com": (None, "block"),
        "http://casino.com?x": (None, "block"),
        "http://a.net": (None, "allow"),
        "net/": (None, "allow"),
        "http://" + "s." * 3000 + "net/": ("net/", "block"),
    }
    pages = spark.createDataFrame([(u, 1) for u in cases] + [(None, 1)], "url string, host int")
    got = {r["url"]: (r["judged"]["rule"], r["judged"]["verdict"]) for r in url_filter.judge_urls(pages).collect()}
    assert got == {**cases, None: (None, "allow")}


def test_main_text_leaves_out_everything_around_the_article():
    around = "the menu of the site and all that is in it for you to read and to see, with the links"
    page = f"""<html><head><title>t</title><style>p{{}}</style></head><body><header>{around}</header><nav><a href=x>Home</a></nav>
      <div class="cookie-notice">{around}</div><article><h1>A &amp; B</h1><p>First <b>of
      all</b><br>this.<p>Second.</p><form><input>{around}</form><script>"</p>"</script><div class="comments">{around}</div></article>
      <aside>{around}</aside><footer>&copy; {around}</footer></body></html>"""
    assert main_text.main_text(page) == "A & B\nFirst of all this.\nSecond."
    plain = f"<body><div><a href=x>Home</a> <a href=y>News</a></div><div><p>{around}</p><p>Short.</p><p>{around}</p></div><div class=ad>{around}</div>"
    assert main_text.main_text(plain) == f"{around}\nShort.\n{around}"
    assert main_text.main_text("") == "" == main_text.main_text("<p")


def test_main_text_without_article_tags():
    text = "This is the first part of a text that is long enough to be seen as the content of the page."
    finnish = "Tämä teksti kertoo pienestä kaupungista, jossa asukkaat rakensivat uuden sillan joen yli viime kesänä."
    for long in (text, finnish):
        page = f"<body><nav><a href=x>Home</a></nav><div><h1>Headline</h1><p>By a writer</p><p>Today</p><p>{long}</p><p>The end.</p></div><footer>Imprint</footer></body>"
        assert main_text.main_text(page) == f"Headline\nBy a writer\nToday\n{long}\nThe end."


def test_main_text_beside_articles_that_are_teasers():
    text = "This is the first part of a text that is long enough to be seen as the content of the page."
    teaser = "<article><a href=x>Another story</a></article>"
    assert main_text.main_text(f"<body><div><h1>Headline</h1><p>{text}</p><p>The end.</p></div>{teaser}</body>") == f"Headline\n{text}\nThe end."
    assert main_text.main_text("<body><p>Our site</p><article><p>Closed today.</p></article><p>Imprint</p></body>") == "Closed today."


@pytest.mark.parametrize(
    "start",
    [
        '<div class="page has-sidebar">', '<div id="content" class="no-sidebar">', '<div class="layout share-enabled">', "<form>",
        '<form action="."><div class="nav-layout sidebar-right">',
    ],
)
@pytest.mark.parametrize("tag", ["article", "div"])
def test_a_wrapper_of_the_page_is_not_boilerplate(start, tag):
    text = "The text of the page is in a place that the layout has a name for, and it is long enough."
    around = f'<div class="sidebar">{text}</div><div class="comments"><h1>Comments</h1><p>{text * 9}</p></div><div class="cookie-notice">{text}</div>'
    page = f"<body>{start}<{tag}><h1>Headline</h1><p>{text}</p><p>{text}</p></{tag}>{around}</body>"
    assert main_text.main_text(page) == f"Headline\n{text}\n{text}"
    assert main_text.main_text(f"<body><p>Hello</p>{around}</body>") in ("", "Hello")


def test_main_text_after_a_menu_of_unclosed_items():
    page = f"<body><nav><ul>{'<li><a href=x>Item</a>' * 1000}</ul></nav><article><p>First.</p></article></body>"
    assert main_text.main_text(page) == "First."


def test_toxicity_on_held_out_texts(spark):
    rude = ["grumblefool", "nastywort", "blockhead"]  # made-up insults
    common = "and the river carries small boats past old towns where people trade bread wool salt or fish under tall trees".split()

    def text(i):
        own = random.Random(i).choices(common, k=120)
        if i % 4 == 0:
            for k in range(5):
                own[random.Random(i + k).randrange(120)] = rude[(i + k) % 3]
        return " ".join(own)

    texts = [text(i) for i in range(400)] + ODD
    labels = spark.createDataFrame([(i, int(i % 4 == 0), 1) for i in range(300)] + [(None, 1, 1), (301, None, 1)], "doc_id long, toxic int, text int")
    docs = frame(spark, texts)
    model = toxicity.fit(docs, labels)
    scores = {r["doc_id"]: r["s"] for r in docs.select("doc_id", toxicity.toxicity(model, F.col("text")).alias("s")).collect()}
    right = sum((scores[i] >= 0.5) == (i % 4 == 0) for i in range(300, 400))
    assert right >= 97
    assert all(0 <= s <= 1 for s in scores.values())
    assert all(scores[400 + i] < 0.5 for i in range(4))


def test_every_word_has_a_toxicity_of_its_own(spark, monkeypatch):
    # A made-up insult and an ordinary word whose hashes agree in 22 mixed bits.
    insult, plain = "grumblefool", "plain4303554"
    texts = [" ".join([*words(60, i), *([insult] * 2 if i % 4 == 0 else [plain] * 8)]) for i in range(240)] + ODD
    docs = frame(spark, texts)
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(160)], "doc_id long, toxic int")
    scores = []
    for most in (toxicity.BROADCAST_WORDS, 0):  # broadcast, then joined
        monkeypatch.setattr(toxicity, "BROADCAST_WORDS", most)
        scored = toxicity.with_toxicity(docs, toxicity.fit(docs, labels))
        assert scored.columns == [*docs.columns, "toxicity"]
        scores.append([r["toxicity"] for r in scored.orderBy("doc_id").collect()])
    assert all((scores[0][i] >= 0.5) == (i % 4 == 0) for i in range(160, 240))
    assert np.allclose(*scores)


def test_ordinal_grades_on_held_out_texts():
    kinds = ["$$$ {} %%%", "{} - {}", "{}, and {}."]
    texts = [" ".join(kinds[i % 3].format(*words(2, 7 * i + k)) for k in range(30)) for i in range(240)]
    x = np.stack([quality.shares(t) for t in texts[:180]])
    model = quality.fit_ordinal(x, np.array([i % 3 for i in range(180)]))
    tails = np.array([model.tails(t) for t in texts[180:]])
    assert (np.diff(model.thresholds) > 0).all()
    assert ((tails > 0.5).sum(axis=1) == [i % 3 for i in range(180, 240)]).mean() >= 0.95
    assert len(quality.fit_ordinal(x[:3], np.array([1, 1, 1])).tails("a")) == 0


def test_ratings_without_a_label_are_left_out(spark, tmp_path):
    good, bad = "Well written words of a good text. ", "zz9 !! $$ click ## "
    texts = [(i, (good if i % 2 else bad) * (3 + i % 5)) for i in range(60)]
    spark.createDataFrame(texts, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    # bad texts without a label would otherwise count as the best ones
    labels = [(i, 1 if i % 2 else 0 if i < 20 else None, 0) for i in range(60)] + [(None, 1, 1), (1, 1, None)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    assert {r["doc_id"]: r["keep"] for r in quality.grade_documents(spark, str(tmp_path)).collect()} == {i: bool(i % 2) for i in range(60)}


def test_the_pipelines_line_stage_drops_what_nothing_is_left_of(spark):
    import corpus_pipeline

    passage = "\n".join(" ".join(words(20, i)) for i in range(5))
    own = " ".join(words(60, 77))
    docs = spark.createDataFrame([(1, passage, 1), (2, passage, 1), (3, f"{own}\n{passage}", 1), (4, "", 0), (5, None, None)], "doc_id long, text string, n_chars long")
    left = {r["doc_id"]: (r["text"], r["n_chars"]) for r in corpus_pipeline.drop_repeated_lines(spark, docs, "").collect()}
    assert left == {1: (passage, len(passage)), 3: (own, len(own)), 4: ("", 0), 5: (None, None)}


def test_queries_on_empty_tables(spark, documents_dir, tmp_path):
    import corpus_pipeline

    for name in ("documents", "labels", "benchmark", "pages"):
        spark.read.parquet(f"{documents_dir}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    for query in (
        exact_dedup.keep_largest_id, near_duplicates.similar_documents, line_dedup.documents_without_repeats, packing.pack_documents,
        decontamination.contaminated_documents, toxicity.score_documents, quality.grade_documents, tokens.line_token_counts,
        main_text.page_texts, url_filter.judge_pages, corpus_pipeline.run,
    ):
        assert query(spark, str(tmp_path)).count() == 0


def test_exact_copies_report(spark, documents_dir):
    rows = {r["doc_id"]: r for r in exact_dedup.keep_largest_id(spark, documents_dir).collect()}
    texts = dict(spark.read.parquet(f"{documents_dir}/documents.parquet").select("doc_id", "text").collect())
    groups = {}
    for i, t in texts.items():
        groups.setdefault(t or "", []).append(i)
    for t, ids in groups.items():
        for i in ids:
            expected = (max(ids), len(ids), i == max(ids), hashlib.sha256(t.encode()).hexdigest())
            assert tuple(rows[i])[1:] == expected
