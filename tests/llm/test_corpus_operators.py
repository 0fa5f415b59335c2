"""Corpus operators against plain Python readings of small invented tables.

All texts, credentials and markup are made up for the tests.
"""

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from kassenbuch.llm import (
    decontamination,
    fm_index,
    html_text,
    licenses,
    packing,
    quality,
    secrets,
    substring_dedup,
    tokens,
    url_filter,
)

SMALL = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
SCHEMA = "doc_id long, text string, lang string, n_words string"


def words(text, fold=False):
    return re.findall("[^\x20\x09-\x0d]+", (text or "").translate(SMALL if fold else {}))


def plain_words(text):
    return re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", (text or "").translate(SMALL))


def corpus():
    """Documents with copies, edits, shared passages, odd texts, null and repeated ids."""
    rng = random.Random(7)
    vocabulary = ["".join(rng.choice("abcdeéß") for _ in range(rng.randint(1, 6))) for _ in range(300)]
    prose = lambda n: [rng.choice(vocabulary) for _ in range(n)]
    passage, rows = prose(60), []
    for i in range(40):
        text = prose(rng.randint(1, 200))
        if i % 4 == 0:
            text[len(text) // 2 : len(text) // 2] = passage
        rows.append((i, " ".join(text)))
        if i % 5 == 0:
            edited = list(text)
            edited[rng.randrange(len(text))] = "Changed"
            rows += [(100 + i, " ".join(text).upper()), (200 + i, "\t".join(edited)), (i, " ".join(text))]
    rows += [(300, None), (301, ""), (302, " \n "), (None, " ".join(passage)), (None, None), (303, "a b"), (304, "A B")]
    rows += [(305, " ".join(prose(30_000))), (1, "another text under an id that exists")]
    return [(i, t, "xx", "clash") for i, t in rows]


@pytest.fixture(scope="module")
def rows():
    return corpus()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_fm_index_finds_every_place():
    rng = np.random.default_rng(1)
    text = rng.integers(0, 4, 3000)
    index = fm_index.FMIndex(text, 3)
    patterns = np.array([[1, 2, 3], [3, 3, 1], [2, 2, 2]])
    number, low, high = index.search(patterns)
    for n, a, b in zip(number, low, high):
        found = sorted(index.locate(np.arange(a, b)).tolist())
        assert found == [i for i in range(len(text) - 2) if (text[i : i + 3] == patterns[n]).all()]


def test_repeated_passages_equal_all_windows(docs, rows, empty):
    least = {}
    for doc_id, text, *_ in rows:
        w = words(text)
        for i in range(len(w) - 49):
            if doc_id is not None:
                key = tuple(w[i : i + 50])
                least[key] = min(doc_id, least.get(key, doc_id))
    want = []
    for doc_id, text, *_ in rows:
        w, gone = words(text), set()
        for i in range(len(w) - 49):
            if doc_id is not None and least[tuple(w[i : i + 50])] < doc_id:
                gone.update(range(i, i + 50))
        want.append((str(doc_id), len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone)))
    got = substring_dedup.remove_repeats(docs).collect()
    assert sorted((str(r[0]), *r[1:]) for r in got) == sorted(want)
    assert substring_dedup.remove_repeats(empty).count() == 0


def test_benchmark_passages_equal_a_plain_search(spark, docs, rows, empty):
    items = [(1, " ".join(words(rows[0][1])[:25])), (2, "a b"), (3, None), (None, "another text"), (4, "...")]
    phrases = spark.createDataFrame(items, "item_id long, text string")
    windows = {}
    for item, text in items:
        w = plain_words(text)
        for i in range(max(1, len(w) - 9) if w else 0):
            windows.setdefault(tuple(w[i : i + 10]), set()).add(item)
    want = []
    for doc_id, text, *_ in rows:
        w, hit, found = plain_words(text), set(), set()
        for window, owners in windows.items():
            for i in range(len(w) - len(window) + 1):
                if tuple(w[i : i + len(window)]) == window:
                    hit.update(range(i, i + len(window)))
                    found |= owners - {None}
        want.append((str(doc_id), len(w), len(hit), sorted(map(str, found))))
    keyed = docs.select(F.col("doc_id").alias("row"), "text")
    got = decontamination.search_phrases(keyed, phrases).collect()
    assert sorted((str(r["row"]), r["n_words"], sum(b - a for a, b in r["spans"]), r["items"]) for r in got) == sorted(want)
    clean = decontamination.remove_leaks(docs, phrases)
    assert clean.columns == docs.columns and clean.count() == len(rows)
    assert decontamination.remove_leaks(empty, phrases).count() == 0
    assert decontamination.search_phrases(keyed, phrases.limit(0)).where("size(items) > 0").count() == 0


def test_more_benchmark_text_takes_more_passes(spark, docs, monkeypatch):
    items = spark.createDataFrame([(i, f"a b {i}") for i in range(9)] + [(99, "a b")], "item_id long, text string")
    keyed = docs.select(F.col("doc_id").alias("row"), "text")
    once = decontamination.search_phrases(keyed, items, cut=True).collect()
    monkeypatch.setattr(decontamination, "PASS_CHARS", 15)
    assert sorted(map(str, decontamination.search_phrases(keyed, items, cut=True).collect())) == sorted(map(str, once))


def test_secrets_and_their_replacement(spark):
    random_part = "a1B2" * 7 + "zz"
    good = "ghp_" + random_part + secrets.checksum(random_part)
    text = f'é Token: "abcdefghijkl" and {good} x {good[:-1]}_ AKIA{"Q7" * 8} {"0af" * 6} password=short'
    assert [(k, text[a:b]) for k, a, b in secrets.find_secrets(text)] == [
        ("assign", 'Token: "abcdefghijkl'),
        ("github", good),
        ("access", "AKIA" + "Q7" * 8),
        ("hex", "0af" * 6),
    ]
    docs = spark.createDataFrame([(1, text, 5), (2, None, 0), (None, "", 0)], "doc_id long, text string, n_chars long")
    clean = {r["doc_id"]: r for r in secrets.redact_secrets(docs).collect()}
    assert clean[1]["text"].startswith('é [assign]" and [github] x') and clean[1]["n_chars"] == len(clean[1]["text"])
    assert clean[2]["text"] == "" and secrets.redact_secrets(docs.limit(0)).count() == 0


@pytest.mark.parametrize("bits", [1, 7, 16, 17, 32])
def test_bit_packing_round_trip(bits):
    ids = np.random.default_rng(bits).integers(0, 2**bits, 10_001).astype("<u4")
    packed, starts = tokens.pack_bits(ids, bits)
    assert len(packed) <= len(ids) * bits // 8 + 4
    assert (tokens.unpack_bits(packed, bits, len(ids), starts) == ids).all()
    assert (tokens.unpack_bits(packed, bits, len(ids), starts, 4000, 9000) == ids[4000:9000]).all()


def test_pieces_have_the_ids_of_whole_texts(monkeypatch):
    import random

    import pyarrow as pa

    monkeypatch.setattr(tokens, "MEMORY", 2000)
    monkeypatch.setattr(tokens, "SLICE_BYTES", 5000)
    with open(tokens.default_tokenizer(), encoding="utf-8") as file:
        encoder = tokens.PieceEncoder(file.read())
    pick = random.Random(11)
    parts = [*"ab.,1!?'\")  \n\n\t\r\x1c\x85\xa0\u2003\u3000\u00e9\u4e2d\u0420\u00a3\u200b\0", "<|endoftext|>", "'s", "  "]
    texts = [None, "", *("".join(pick.choices(parts, k=pick.randrange(14))) for _ in range(20_000))]
    want = [one.ids for one in encoder.tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)]
    runs = encoder.encode(pa.array(texts))
    got = [ids[a:b].tolist() for _, _, ids, ends in runs for a, b in zip(ends[:-1], ends[1:])]
    assert got == want


def test_token_files_round_trip(spark, docs, rows, empty, workdir):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    odd = ["a  b", "a   b \n\n c", " x\ty ", "\n\n\n", "don't  <|endoftext|>  é　 z", "\x1c \x85 a\0b", "  ", "a \n b"]
    rng = random.Random(3)
    odd += ["".join(rng.choice(" \n\ta'sé1. ") for _ in range(40)) for _ in range(300)]
    more = spark.createDataFrame([(1000 + i, t) for i, t in enumerate(odd)], "doc_id long, text string")
    own = [(r[0], r[1]) for r in rows] + [(1000 + i, t) for i, t in enumerate(odd)]
    tokens.write_token_ids(docs.select("doc_id", "text").unionByName(more), path, f"{workdir}/ids")
    got = tokens.document_checksums(tokens.read_token_ids(spark, f"{workdir}/ids")).orderBy("start").collect()
    tokenizer = Tokenizer.from_file(path)
    assert tokenizer.encode(odd[4], add_special_tokens=False).ids.count(tokenizer.token_to_id("<|endoftext|>")) == 1
    ids = [tokenizer.encode(t or "", add_special_tokens=False).ids + [0] for _, t in own]
    want = sorted((str(i), len(x), zlib.crc32(np.array(x, "<u4").tobytes())) for (i, _), x in zip(own, ids))
    assert sorted((str(r[0]), r[2], r[3]) for r in got) == want
    assert [r["start"] for r in got] == np.cumsum([0] + [r["n_tokens"] for r in got])[:-1].tolist()
    order = [r["doc_id"] for r in got if r["doc_id"] is not None]
    assert order == sorted(order)
    tokens.write_token_ids(empty, path, f"{workdir}/none")
    assert tokens.document_checksums(tokens.read_token_ids(spark, f"{workdir}/none")).count() == 0


def test_url_rules_and_cascade(spark):
    urls = [f"http://h{i}{'.spam' * (i % 7 == 0)}.net/x?u=http://a" for i in range(3000)]
    urls += ["HTTPS://WWW.Example.org/en/12#a", "https://example.org", "http://a.com/de/", "http://xcom/de/", "a.com/de/", None, ""]
    pages = spark.createDataFrame([(i, u, "clash") for i, u in enumerate(urls)], "page_id long, url string, key string")
    got = {r["page_id"]: r for r in url_filter.judge_urls(pages).collect()}
    assert all((got[i]["verdict"] == "block") == (i % 7 == 0) for i in range(3000))
    assert [tuple(got[3000 + i][c] for c in ("host", "path", "rule", "verdict")) for i in range(7)] == [
        ("www.example.org", "/en/12", "example.org/en/1", "block"),
        ("example.org", "", None, "allow"),
        ("a.com", "/de/", "com/de/", "block"),
        ("xcom", "/de/", None, "allow"),
        ("", "", None, "allow"),
        ("", "", None, "allow"),
        ("", "", None, "allow"),
    ]
    assert url_filter.judge_urls(pages.limit(0)).count() == 0


def test_listed_hosts_are_blocked_exactly(spark, monkeypatch):
    rng = random.Random(4)
    hosts = [f"{rng.randrange(16**6):06x}.example.net" for _ in range(4000)]
    listed = set(rng.sample(hosts, 700))
    rows = [(i, f"https://{h.upper()}/a?b", "own", "clash") for i, h in enumerate(hosts)] + [(None, None, None, None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, key string, rule string")
    entries = [(h if i % 2 else f"http://{h}/x",) for i, h in enumerate(sorted(listed))]
    entries = spark.createDataFrame(entries + [(None,), ("",), ("absent.example",)] + entries[:9], "url string")
    for most in (url_filter.MAX_LEVEL_KEYS, 10):
        monkeypatch.setattr(url_filter.listed_in_cascade, "__defaults__", (most,))
        judged = url_filter.judge_urls(pages, entries)
        assert sorted(judged.columns) == ["host", "key", "page_id", "path", "rule", "url", "verdict"]
        got = judged.collect()
        assert len(got) == len(rows) and {r["key"] for r in got} == {"own", None}
        assert {r["host"] for r in got if r["verdict"] == "block"} == listed


def test_bucket_bounds_are_the_best():
    from itertools import combinations

    lengths = [(0, 2), (3, 5), (4, 1), (9, 7), (10, 2), (30, 1), (31, 4)]
    cost = lambda bounds: sum(n * (min(b for b in bounds if b >= size) - size) for size, n in lengths)
    sizes = [size for size, _ in lengths[:-1]]
    for k in (1, 2, 3, 4, 9):
        best = min(cost([*c, 31]) for j in range(min(k, 7)) for c in combinations(sizes, j))
        found = packing.bucket_bounds(lengths, k)
        assert len(found) <= k and cost(found) == best


def test_packing_holds_every_token_once(docs, rows, empty):
    packed = packing.pack(docs, packing.word_count(F.col("text")), max_length=64, buckets=4, batch_tokens=256).collect()
    assert sum(r["n_tokens"] for r in packed) == sum(len(words(r[1])) for r in rows)
    batches = {}
    for r in packed:
        assert r["n_tokens"] <= r["padded_to"] <= 64
        batches.setdefault(r["batch"], []).append(r["padded_to"])
    assert all(len(set(b)) == 1 and sum(b) <= 256 or b[0] == 0 for b in batches.values())
    assert packing.pack(empty, packing.word_count(F.col("text"))).count() == 0


def test_batches_are_measured_in_token_ids(spark, workdir):
    from tokenizers import Tokenizer

    texts = ["longwordwithoutanyspace" * 600, "a b c", None, ""]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    df.write.parquet(f"{workdir}/documents.parquet")
    tokenizer = Tokenizer.from_file(tokens.default_tokenizer())
    want = {i: tokenizer.encode(t or "", add_special_tokens=False).ids for i, t in enumerate(texts)}
    assert len(want[0]) > packing.MAX_LENGTH
    for packed in (packing.packed_documents(spark, workdir), corpus_pipeline.form_batches(spark, df, workdir)):
        sizes = dict.fromkeys(want, 0)
        for r in packed.collect():
            assert r["n_tokens"] <= packing.MAX_LENGTH and r["start"] == r["piece"] * packing.MAX_LENGTH
            sizes[r["doc_id"]] += r["n_tokens"]
        assert sizes == {i: len(ids) for i, ids in want.items()}
    pieces = corpus_pipeline.form_batches(spark, df, workdir).orderBy("doc_id", "piece").collect()
    assert all(len(r["ids"]) == r["n_tokens"] for r in pieces)
    assert {i: sum((r["ids"] for r in pieces if r["doc_id"] == i), []) for i in want} == want


def test_main_text_of_pages(spark):
    nav = "<nav><a>Home</a></nav>"
    shared = "<div>one two three four five six seven eight</div>"
    pages = [
        (1, "http://a.net/1", f"<html>{nav}<article><h1>T &amp; U</h1><p>fo<b>o</b>\n b&eacute;<aside>no</aside><p>x<br>y<script>'</p>'</script></article><footer>f"),
        (2, "http://a.net/2", f"{nav}{shared}<p>only here</p><div class='site-comments'>c</div>"),
        (3, "http://a.net/3", f"{nav}{shared}<p>and there<!-- <p>x"),
        (4, "http://b.net/3", shared),
        (5, None, None),
        (None, "x", ""),
    ]
    pages += [(i, f"http://a.net/{i}", f"{nav}{shared}<p>more {i}") for i in (6, 7, 8)]
    df = spark.createDataFrame(pages, "page_id long, url string, html string")
    got = {r["page_id"]: r["text"] for r in html_text.extract_text(df).collect()}
    assert got == {
        1: "T & U foo bé x y",
        2: "only here",
        3: "and there",
        4: "one two three four five six seven eight",
        5: "",
        None: "",
        **{i: f"more {i}" for i in (6, 7, 8)},
    }
    assert html_text.extract_text(df.limit(0)).count() == 0


def test_copies_and_quotes_are_not_boilerplate(spark):
    article = "an article that stands under many urls of its host keeps every word"
    quote = "one sentence of nine words that two pages quote"
    texts = [article] * 8 + [f"first {quote} here", f"second {quote} there"]
    pages = [(i, f"http://a.net/{i}", f"<nav>menu</nav><p>{text}</p>") for i, text in enumerate(texts)]
    df = spark.createDataFrame(pages, "page_id long, url string, html string")
    assert {r["page_id"]: r["text"] for r in html_text.extract_text(df).collect()} == dict(enumerate(texts))


def test_notices_of_a_large_host_are_found_across_all_pages(spark):
    notice = "this shop is closed on all public holidays of the year"
    texts = [(notice, f"{i} only") for i in range(5000)]
    rare = lambda k: " ".join(f"{word}{k}" for word in "a rare notice that stands on five pages".split())
    texts += [(rare(k), f"{k}-{i} only") for k in range(40) for i in range(5)]
    pages = [(i, f"http://a.net/{i}", f"<p>{repeated}</p><p>{own}</p>") for i, (repeated, own) in enumerate(texts)]
    df = spark.createDataFrame(pages, "page_id long, url string, html string").repartition(7)
    got = {r["page_id"]: (r["text"], r["n_repeated"]) for r in html_text.extract_text(df).collect()}
    assert got == {i: (own, len(repeated.split())) for i, (repeated, own) in enumerate(texts)}


@pytest.mark.parametrize(
    "source, text",
    [
        ("<body class='right-sidebar'><article class='post no-comments'>a<p>b</article>", "a b"),
        ("<main id=share>a<div class=comments><article>c</article></div></main>", "a"),
        ("<div class='has sidebar'><nav>n</nav><article>a b</article><div class=related>r</div></div>", "a b"),
        ("<p>long main text</p><div class=sidebar><article>short</article></div>", "long main text"),
        ("<div class='page sidebar'><p>a</p><div class=comments>c</div></div>", "a"),
        ("<article>a<svg class='x'/> b <svg><title>t</title></svg>c</article>", "a b c"),
        ("<article><h2 id='related-work'>a</h2><h2 id=comments-on-style class=menu>b</h2></article>", "a b"),
        ("<article><pre><code>a <span class='hljs-comment'>b</span></code></pre></article>", "a b"),
        ("<article><div class='share-price'>a</div><table class='menu-table menu'><tr><td>b</table></article>", "a b"),
        ("<article>a<div class='wide related-posts'>x</div><p class=advert>x</p><div class=cookie_notice>x</div>b</article>", "a b"),
        ("<article><div><button>x</div><p>a<select><option>x</select>b</article>", "a b"),
    ],
)
def test_names_of_frames_do_not_empty_a_page(source, text):
    page = html_text.read_page(source)
    loose = [t for furniture, t in page.outside if not furniture]
    assert " ".join(page.article if page.marked else loose) == text


def test_license_phrases_and_notices(spark, empty):
    from kassenbuch.llm.license_texts import NOTICES

    edited = NOTICES["mit"].replace("free of charge", "free and without charge").replace("merge, ", "")
    texts = ["It is under the MIT License. (Under the MIT-license!)", f"a b {edited} c", "cc by", None, "", "CC BY NC"]
    df = spark.createDataFrame([(i % 5, t) for i, t in enumerate(texts)], "doc_id long, text string")
    got = sorted(licenses.scan_licenses(df).collect(), key=lambda r: (r["doc_id"], -r["n_words"]))
    assert [r["n_words"] for r in got] == [10, 3, len(plain_words(texts[1])), 2, 0, 0]
    assert sorted(p["place"] for p in got[0]["places"]) == [2, 6] and got[1]["places"][0]["label"] == "cc-by-nc"
    assert [f["label"] for f in got[2]["found"]] == ["mit"] and got[3]["places"] is None
    assert licenses.scan_licenses(empty).count() == 0


def test_short_license_statements_count_in_full_only(spark):
    texts = [
        "x\nThis work is licensed under the GNU General Public License, version 3.",
        "All rights reserved.",
        "All rights are reserved. GNU Public License",
    ]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: r for r in licenses.scan_licenses(df).collect()}
    assert [[tuple(f) for f in got[i]["found"] or []] for i in range(3)] == [[("gpl", 1.0)], [("all-rights-reserved", 1.0)], []]
    assert not any(r["places"] for r in got.values())


def test_similar_licenses_are_told_apart(spark):
    from kassenbuch.llm.license_texts import NOTICES

    texts = [(label, text) for label, text in NOTICES.items()]
    texts += [
        ("cc-by", "This work is licensed under a Creative Commons Attribution 3.0 Unported License."),
        ("cc-by-nd", "This work is licensed under a Creative Commons Attribution-NoDerivs 3.0 Unported License."),
        ("cc-by,gpl", f"{NOTICES['cc-by']} {NOTICES['gpl']}"),
    ]
    df = spark.createDataFrame([(i, text) for i, (_, text) in enumerate(texts)], "doc_id long, text string")
    got = {r["doc_id"]: ",".join(sorted(f["label"] for f in r["found"])) for r in licenses.scan_licenses(df).collect()}
    assert got == {i: labels for i, (labels, _) in enumerate(texts)}


def test_text_statistics_equal_a_plain_count(docs, rows):
    more = docs.sparkSession.createDataFrame([(900, "a b c a b c a\nx\nx\n \n#|x"), (901, "a a a a")], "doc_id long, text string")
    own = [(r[0], r[1]) for r in rows] + [(r[0], r[1]) for r in more.collect()]
    want = []
    for doc_id, text in own:
        w, lines = words(text), [x for x in (text or "").split("\n") if words(x)]
        grams = [tuple(w[i : i + 3]) for i in range(len(w) - 2)]
        again = {i + k for i, g in enumerate(grams) if grams.count(g) > 1 for k in range(3)} if len(w) < 5000 else None
        want.append((str(doc_id), len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), again and len(again) or 0))
    stats = quality.with_statistics(docs.select("doc_id", "text").unionByName(more))
    got = stats.select("doc_id", "stats.*").collect()
    counts = [(str(r["doc_id"]), r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) for r in got]
    short = lambda rows: sorted(r for r in rows if r[1] < 5000)
    assert short(counts) == short(want)


def test_decision_list_learns_held_out_documents():
    rng = random.Random(5)
    index = quality.FEATURES.index

    def row():
        x = [rng.random() for _ in quality.FEATURES]
        bad = x[index("symbol_share")] > 0.7 or (x[index("upper_share")] > 0.8 and x[index("chars_per_word")] < 0.5)
        return tuple(x), bad

    rules = quality.learn_rules([row() for _ in range(3000)])
    held_out = [row() for _ in range(2000)]
    right = sum(any(all(t.holds(x) for t in rule) for rule in rules) == bad for x, bad in held_out)
    assert right >= 0.95 * len(held_out)
    assert quality.learn_rules([]) == [] and quality.learn_rules([((0.0,) * len(quality.FEATURES), False)] * 9) == []
