"""Main text, fill-in-the-middle and source divergence against plain versions, on small made-up rows with odd cases."""

import hashlib
import itertools
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from sitelens.llm import divergence, fill_in_middle, main_text

LOWER = {i: i + 32 for i in range(65, 91)}
ODD_TEXTS = [None, "", " ", "\n\n", "a", "é", "日本語 text\nwith lines\n", "has <S> inside", "<", "<<S", " lead", "x" * 3000, "😀 " * 700, "a\n\nb c\r\n d"]


def made_up_texts(n, seed=3):
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcDEéß日", k=rng.randint(1, 6))) for _ in range(60)]
    return ["".join(rng.choice(words) + rng.choice([" ", "  ", "\n", ", ", "-", "1"]) for _ in range(rng.randint(1, 80))) for _ in range(n)]


def units(text, unit):
    """Where each unit of a text starts."""
    if unit == "characters":
        return list(range(len(text)))
    if unit == "lines":
        return [i for i in range(len(text)) if i == 0 or text[i - 1] == "\n"]
    return [m.start() for m in re.finditer(r"[^\x20\x09-\x0D]+", text)]


@pytest.mark.parametrize("unit", ["characters", "words", "lines"])
def test_fill_in_middle_matches_plain_cutting(spark, unit):
    texts = dict(enumerate(ODD_TEXTS + made_up_texts(150)))
    docs = spark.createDataFrame([(i, t, "kept", "out", [1]) for i, t in texts.items()], "doc_id long, text string, draws string, output string, extra array<int>").repartition(3)
    found = fill_in_middle.fill_in_middle(docs, unit=unit).withColumn("restored", fill_in_middle.restored_text(F.col("output"), F.col("form")))
    assert found.columns[:4] == ["doc_id", "text", "draws", "extra"]
    forms = Counter()
    for r in found.collect():
        text = texts[r.doc_id] or ""
        digest = hashlib.sha256(f"1:{r.doc_id}".encode()).hexdigest()
        h = [int(digest[8 * k:8 * k + 8], 16) for k in range(4)]
        starts = units(text, unit)
        n = len(starts)
        one, two = (0 if k == 0 else len(text) if k == n else starts[k] for k in sorted((h[0] % (n + 1), h[1] % (n + 1))))
        prefix, middle, suffix = text[:one], text[one:two], text[two:]
        if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
            expected = ("plain", None, None, text)
        elif h[3] % 100 < 20:
            expected = ("spm", one, two - one, f"<S>{suffix}<P>{prefix}<M>{middle}")
        else:
            expected = ("psm", one, two - one, f"<P>{prefix}<S>{suffix}<M>{middle}")
        assert (r.n, r.form, r.prefix_chars, r.middle_chars, r.output) == (n, *expected)
        assert (r.restored, r.draws) == (text, "kept")
        forms[r.form] += 1
    assert len(forms) == 3


def test_wavelet_ranks_match_counting():
    values = np.random.default_rng(1).integers(0, 5, 1000).astype(np.uint8)
    for size in (0, 1, 63, 64, 65, 1000):
        matrix, at = fill_in_middle.WaveletMatrix(values[:size]), np.arange(size + 1)
        for value in range(5):
            assert matrix.rank(value, at).tolist() == [int((values[:i] == value).sum()) for i in at]


ARTICLE = ["A short headline", "The first paragraph is long enough to look like prose & tells the story at some length.", "Short one.",
           "Another paragraph follows here, with a link inside the text and further words after it."]
PAGES = {
    "semantic": f"""<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style><script>var t="</p><p>no";</script></head><body class="has-sidebar">
        <header><a href=/>Site name of a paper</a></header><nav><ul><li><a href=/a>Home</a><li><a href=/b>News</a></ul></nav>
        <article><header><h1>{ARTICLE[0]}</h1></header><p><b>{ARTICLE[1].replace("&", "&amp;")}<br><p>{ARTICLE[2]}<div class="ad">Buy this very good thing today, it is on sale.</div>
        <p>Another paragraph&#32;follows here,
            with a <a href=/x>link</a> inside the text and further words after it.</p></article>
        <aside><p>Ten other stories that our readers liked a lot this week.</p></aside>
        <section id="comments"><article><p>I am a reader and I think that this is a very good story, thank you for it.</p></article></section>
        <footer>&copy; The paper. All rights reserved.</footer>""",
    "plain": f"""<div><a href=/>Home</a> | <a href=/b>About us</a></div><div class="cookie-notice"><p>We use cookies to make this page better for everyone who reads it.</p></div>
        <table><tr><td><a href=/1>First link</a><td><h2>{ARTICLE[0]}</h2><p>{ARTICLE[1]}</p><p>{ARTICLE[2]}</p><p>{ARTICLE[3]}</p></table>
        <form><p>Your name<input name=n></p><button>Send</button></form><div>&copy; 2020 Somebody</div>""",
}


def test_main_text_of_made_up_pages(spark):
    rows = [(k, page, "old") for k, page in PAGES.items()] + [("null", None, None), ("empty", "", None), ("menu", "<nav><a href=/>Home</a></nav>", None)]
    found = main_text.extract_main_text(spark.createDataFrame(rows, "page_id string, html string, text string"))
    assert found.columns == ["page_id", "html", "text"]
    assert {r.page_id: r.text for r in found.collect()} == {k: "\n".join(ARTICLE) for k in PAGES} | {"null": "", "empty": "", "menu": ""}


def test_main_text_of_a_very_long_page():
    page = "<article>" + "".join(f"<p>Paragraph {i} has a few words.<div class=ad>Advert.</div>" for i in range(5000)) + "<div>" * 5000
    assert main_text.main_text(page).split("\n") == [f"Paragraph {i} has a few words." for i in range(5000)]


def test_minimum_cut_is_the_cheapest_labelling():
    rng = random.Random(4)
    for _ in range(200):
        n = rng.randint(1, 8)
        costs = [rng.randint(-9, 9) for _ in range(n)]
        edges = [(a, b, rng.randint(0, 6)) for a, b in itertools.combinations(range(n), 2) if rng.random() < 0.5]

        def price(kept):
            return (sum(abs(c) for c, k in zip(costs, kept) if k != (c > 0)) + sum(w for a, b, w in edges if kept[a] != kept[b]))

        assert price(main_text.minimum_cut(costs, edges)) == min(map(price, itertools.product((False, True), repeat=n)))


def plain_divergence(rows, min_docs=3, top=200):
    """The same by counting every term of every pair."""
    groups, holders = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
        groups[lang or "", source or ""].update(terms)
        holders[lang or ""].update(set(terms))
    kept = {lang: {t for t, d in found.items() if d >= min_docs} for lang, found in holders.items()}

    def shares(counts, terms):
        total = sum(counts[t] for t in terms) + len(terms)
        return {t: 1 + 10 ** 9 * (counts[t] + 1) // total for t in terms}

    out = set()
    for (lang, source), counts in groups.items():
        p = shares(counts, kept[lang])
        pairs = []
        for (other_lang, other), more in groups.items():
            if other_lang == lang and other != source:
                q = shares(more, kept[lang])
                pairs.append((-sum((p[t] - q[t]) ** 2 // q[t] for t in p), other))
        whole = sum((c for (x, _), c in groups.items() if x == lang), Counter())
        q = shares(whole, kept[lang])
        terms = sorted((-((p[t] - q[t]) ** 2 // q[t]), t.encode(), t) for t in p if counts[t] and p[t] > q[t])[:top]
        out |= {(lang, source, "pair", item, -v, k + 1) for k, (v, item) in enumerate(sorted(pairs))}
        out |= {(lang, source, "term", t, -v, k + 1) for k, (v, _, t) in enumerate(terms)}
    return out


@pytest.mark.parametrize("shard_rows, top", [(200_000, 200), (50, 5)])
def test_source_divergence_matches_plain_counting(spark, monkeypatch, shard_rows, top):
    monkeypatch.setattr(divergence, "SHARD_ROWS", shard_rows)
    rng = random.Random(6)
    words = ["".join(rng.choices("abcDEéß日", k=rng.randint(1, 5))) for _ in range(300)]
    rows = [(t, rng.choice(["en", "de", None]), rng.choice(["a", "b", "é", None, ""])) for t in ODD_TEXTS + made_up_texts(60)]
    rows += [(" ".join(words[int(rng.paretovariate(0.7)) % 300] for _ in range(200)), "en", rng.choice("abc")) for _ in range(80)]
    rows += [("only here", "fr", "a"), (None, "fr", "b"), ("1 2 3", "fr", "c"), ("alone", "xx", "a")]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "text string, lang string, source string, value string").repartition(4)
    found = [tuple(r) for r in divergence.source_divergence(docs, top=top).collect()]
    assert len(found) == len(set(found)) and set(found) == plain_divergence(rows, top=top)


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, source string, html string")
    assert all(f(docs).count() == 0 for f in (fill_in_middle.fill_in_middle, main_text.extract_main_text, divergence.source_divergence))
