"""Toxicity grades, URL filter, page text and fingerprints."""

from __future__ import annotations

import hashlib
import html
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from tablewright.llm import extract, fingerprints, toxicity, urls

from .corpus import as_rows, documents


def graded_texts(n: int, seed: int) -> list[tuple[int, str, int]]:
    """Made-up texts: grade 1 holds one or two harsh words, grade 2 five or more."""
    rng = random.Random(seed)
    plain = [f"{a}{b}{c}" for a in "bdfgklm" for b in "aeiou" for c in "lmnrst"]
    harsh = ["zorkish", "zorked", "zorker", "quazz", "vrumped"]
    rows = []
    for i in range(n):
        grade = rng.choice((0, 0, 0, 1, 2))
        words = [rng.choice(plain) for _ in range(rng.randint(20, 200))]
        for _ in range((0, rng.randint(1, 2), rng.randint(5, 9))[grade]):
            words.insert(rng.randrange(len(words)), rng.choice(harsh))
        rows.append((i, " ".join(words), grade))
    return rows


def test_grades_on_held_out_texts(spark):
    train = spark.createDataFrame(graded_texts(900, 1), "doc_id long, text string, grade int")
    model = toxicity.train_grades(train, train)
    held = spark.createDataFrame(graded_texts(400, 2), "doc_id long, text string, grade int")
    rows = held.select("grade", toxicity.toxic_column(model).alias("t")).select(
        F.col("grade").alias("actual"), "t.*").collect()
    assert np.mean([r.toxic == (r.actual > 0) for r in rows]) > 0.97
    severity = [np.mean([r.severity for r in rows if r.actual == g]) for g in range(3)]
    assert severity[0] < severity[1] < severity[2]


def test_toxicity_of_odd_rows(spark):
    docs = documents(spark)
    nothing = spark.createDataFrame([], "doc_id long, grade int")
    harmless = toxicity.train_grades(docs, nothing)
    out = docs.select(toxicity.toxic_column(harmless).alias("t")).select("t.*").collect()
    assert not any(r.toxic or r.grade for r in out) and len(out) == docs.count()


def test_toxicity_on_the_sample_labels(spark, data_root):
    folder = f"{data_root}/sf0.1"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    held = F.col("doc_id") % 4 == 0
    model = toxicity.train_grades(docs, labels.where(~held), "toxic")
    rows = docs.join(labels.where(held), "doc_id").select(
        F.col("toxic").alias("actual"), toxicity.toxic_column(model)["toxic"].alias("found"))
    rows = rows.collect()
    toxic = [r.found for r in rows if r.actual]
    clean = [r.found for r in rows if not r.actual]
    assert np.mean(toxic) >= 0.9 and np.mean(clean) < 0.01


def test_grades_keep_rare_labels(spark):
    """One made-up text in fifty is harsh, and only a tenth of the texts is used."""
    rows = [r for r in graded_texts(6000, 5) if not r[2]]
    harsh = [(10_000 + i, t, g) for i, t, g in graded_texts(200, 6) if g]
    train = spark.createDataFrame(rows + harsh, "doc_id long, text string, grade int")
    model = toxicity.train_grades(train, train, most=400)
    held = spark.createDataFrame(graded_texts(400, 7), "doc_id long, text string, grade int")
    found = held.select("grade", toxicity.toxic_column(model)["toxic"].alias("toxic")).collect()
    assert not any(r.toxic for r in found if not r.grade)
    assert np.mean([r.toxic for r in found if r.grade == 2]) > 0.95


def test_fit_considers_every_feature(monkeypatch):
    """However few features the fit starts from, it ends with the same score for each text."""
    features = [np.array(sorted({toxicity.word_features(w.encode())[0] for w in text.split()}))
                for _, text, _ in graded_texts(500, 8)]
    grades = np.array([g for *_, g in graded_texts(500, 8)])
    scores = []
    for first in (5, 4000):
        monkeypatch.setattr(toxicity, "FIRST_FEATURES", first)
        model = toxicity.fit_grades(features, grades, penalty=5e-3, steps=1000)
        scores.append([sum(model.weights.get(int(f), 0) for f in found) for found in features])
    assert np.corrcoef(scores)[0, 1] > 0.98


RULES = {"net/": "block", "example.net/en/": "allow", "org/fr/": "allow"}


def test_url_parts_and_rules(spark):
    cases = [("http://WWW.Example.NET/en/1?x#y", "www.example.net", "/en/1", "example.net/en/"),
             ("https://example.net/de/1", "example.net", "/de/1", "net/"),
             ("x://badexample.net/en/", "badexample.net", "/en/", "net/"),
             ("http://a.org/fr/://b", "a.org", "/fr/://b", "org/fr/"),
             ("http://a.net", "a.net", "", None), ("http://a.com?q=/net/", "a.com", "", None),
             ("no scheme", "", "", None), ("", "", "", None), (None, "", "", None)]
    df = spark.createDataFrame([(c[0],) for c in cases], "url string")
    rule, _ = urls.matching_rule(RULES, F.col("host"), F.col("path"))
    out = df.select("url", urls.host_of("url").alias("host"), urls.path_of("url").alias("path"))
    assert as_rows(out.withColumn("rule", rule)) == sorted(cases, key=str)


def test_url_model_on_held_out_hosts(spark):
    """The hosts are made up."""
    rng = random.Random(4)
    parts = ["lon", "mar", "tek", "sil", "ber", "dan", "fro"]

    def table(n: int):
        rows = []
        for i in range(n):
            name, bad = "".join(rng.choices(parts, k=3)), i % 3 == 0
            host = f"{name}-{rng.choice(('casino', 'pills'))}" if bad else name
            rows.append((f"https://{host}.example.com/{rng.choice(parts)}/{i}", int(bad)))
        return spark.createDataFrame(rows, "url string, blocked int")

    model = urls.fit_url_model(table(300))
    rows = urls.judge_urls(table(200), "url", {}, model, keep=("blocked",)).collect()
    assert np.mean([(r.verdict == "block") == bool(r.blocked) for r in rows]) > 0.97
    assert all(r.rule is None for r in rows)


def test_hand_labelled_urls_judge_unknown_hosts(spark):
    """The hosts are made up; none is among the labelled ones."""
    bad = ["grand-casino-vip.com/en/1", "pokerking.org/play", "freeporn-clips.com/de/2",
           "cheap-pills-shop.com/en", "ads.webpush.org/banner/1", "track.newsblast.com/pixel",
           "payday-loans-today.com/apply", "www.viagra-order.org/cart"]
    good = ["www.harbournews.com/en/12", "blog.anna-cooks.org/bread", "wiki.oldtrains.org/page/3",
            "physics.westcollege.edu/people", "m.shenthar.com/de/881", "ringtha.org/es/5.html"]
    assert not {url.split("/")[0] for url in bad + good} & {
        url.split("/")[2] for url in urls.ALLOWED + urls.BLOCKED}
    spark.range(3).observe(Observation(), F.count("*")).collect()  # sessions may be observed
    asked = spark.createDataFrame([("https://" + url, url in bad) for url in bad + good]
                                  + [(None, False), ("", False)], "url string, blocked boolean")
    model = urls.fit_url_model(urls.labelled_urls(spark))
    rows = urls.judge_urls(asked, "url", {}, model, keep=("url", "blocked")).collect()
    assert not any(r.verdict == "block" for r in rows if not r.blocked)
    assert np.mean([r.verdict == "block" for r in rows if r.blocked]) >= 0.8
    assert urls.judge_urls(asked.limit(0), "url", {}, model).collect() == []


def test_url_model_keeps_a_rare_label(spark, monkeypatch):
    """The hosts are made up."""
    monkeypatch.setattr(urls, "MOST_LABELLED", 300)
    rows = [(f"https://host{i * 7919 % 10007}.example.com/{i}", 0) for i in range(6000)]
    rows += [(f"https://casino-{name}.example.com/", 1) for name in "abcdefghijklmnopqrst"]
    model = urls.fit_url_model(spark.createDataFrame(rows, "url string, blocked int"))
    asked = spark.createDataFrame([(f"https://casino-{i}x.example.com/", 1) for i in range(20)]
                                  + [(f"https://host{i}.example.com/", 0) for i in range(20)],
                                  "url string, blocked int")
    judged = urls.judge_urls(asked, "url", {}, model, keep=("blocked",)).collect()
    assert all((r.verdict == "block") == bool(r.blocked) for r in judged)


PAGE = """<html><head><title>Not this</title><style>p{{}}</style></head><body class="has-sidebar">
<div class="menu"><a href="/a">Start</a> <a href="/b">News</a></div>{open}
<h1>Fish &amp; chips</h1><p>The first   paragraph is long enough to be
read, <a href="/x">with a link</a> in it.<br>And a second line.<p>The next one was never opened
properly, but it is <b>just</b> as long.<ul><li>One<li>Two</ul><script>var x = "</p>";</script>
<form>Your name</form>{close}<aside>Other stories</aside>
<div id="comments"><p>A reader says that this was a very good and long article.</p></div>
<footer>&copy; 2020</footer></body></html>"""
ARTICLE = ("Fish & chips\nThe first paragraph is long enough to be read, with a link in it. And a "
           "second line.\nThe next one was never opened properly, but it is just as long.\nOne\nTwo")


@pytest.mark.parametrize("tags", [("<article>", "</article>"), ("<div>", "</div>"),
                                  ("<main><div>", "</div></main>"), ("", "")])
def test_page_text(tags):
    assert extract.main_text(PAGE.format(open=tags[0], close=tags[1])) == ARTICLE


PARAGRAPHS = [f"Paragraph {i} of the article is a sentence of its own, about as long as others."
              for i in range(12)]
BESIDE = """<div class="menu"><a href="/a">Start</a></div>{}<div class="sidebar"><p>About us.</p></div>
<div id="comments"><ol><li class="comment"><article id="div-comment-1"><p>A reader says that this was
a very good article.</p></article></li></ol></div>"""


@pytest.mark.parametrize("layout,paragraph", [
    ('<div class="content-sidebar-wrap"><main>{}</main><div class="sidebar">More</div></div>',
     "<p>{}</p>"),
    ('<div class="content-sidebar-wrap"><article>{}</article></div>', "<p>{}</p>"),
    ('<div class="elementor">{}</div>', '<div class="elementor-element elementor-widget" id="widget-7">'
     '<div class="elementor-widget-container"><p>{}</p></div></div>'),
    ('<article><div class="page-banner"><h1>Title</h1></div>{}</article>', "<p>{}</p>")])
@pytest.mark.parametrize("page", ["<body>{}</body>",
                                  '<body><form id="aspnetForm" action="./">{}</form></body>'])
def test_layouts_named_like_noise(page, layout, paragraph):
    html = page.format(BESIDE.format(layout.format("".join(map(paragraph.format, PARAGRAPHS)))))
    title = ["Title"] if "h1" in layout else []
    assert extract.main_text(html) == "\n".join(title + PARAGRAPHS)


def test_long_comments_and_teasers_stay_out():
    comments = "".join(f'<li class="comment"><article id="div-comment-{i}"><p>{p}</p></article></li>'
                       for i, p in enumerate(PARAGRAPHS))
    teasers = '<div class="related"><article><p>Read this too.</p></article></div>'
    for tag in ("article", "div"):
        html = (f"<main><{tag}><p>{'</p><p>'.join(PARAGRAPHS[:4])}</p></{tag}>{teasers}"
                f'<div id="comments"><ol>{comments}</ol></div></main>')
        assert extract.main_text(html) == "\n".join(PARAGRAPHS[:4])
        assert extract.main_text(html.replace("main>", "div>")) == "\n".join(PARAGRAPHS[:4])


def test_article_is_found_by_density_not_by_its_tag():
    long = "<p>" + "</p><p>".join(PARAGRAPHS) + "</p>"
    teaser = "<article><p>Read this too, it is short.</p></article>"
    assert extract.main_text(f"<div>{long}</div>{teaser}") == "\n".join(PARAGRAPHS)
    assert extract.main_text(f"{teaser}<div><div>{long}</div></div>") == "\n".join(PARAGRAPHS)


def test_articles_side_by_side_stay_together():
    for sizes in ((12, 12), (12, 2), (2, 12), (5, 1, 12)):
        parts = [PARAGRAPHS[:n] for n in sizes]
        html = "".join(f"<article><p>{'</p><p>'.join(p)}</p></article>" for p in parts)
        menu = '<div><a href="/a">Start with this</a> <a href="/b">More of the same</a></div>'
        assert extract.main_text(f"<body>{menu}{html}</body>") == "\n".join(sum(parts, []))
    apart = f"<div><h1>Title</h1></div><div><p>{'</p><p>'.join(PARAGRAPHS)}</p></div>"
    assert extract.main_text(apart) == "\n".join(["Title", *PARAGRAPHS])


def test_sample_pages_without_their_article_tag(spark, data_root):
    """Taken apart by patterns, which only fit the plain mark-up of these pages."""
    pages = spark.read.parquet(f"{data_root}/sf0.01/pages.parquet").where("html is not null")
    for (page,) in pages.select("html").collect():
        inner = re.search("(?s)<article>(.*?)</article>", page)[1]
        inner = re.sub(r"(?s)<(script|style|form|aside).*?</\1>|<!--.*?-->|</?(b|i|a|em)\b[^>]*>", "",
                       inner)
        blocks = (" ".join(html.unescape(b).split()) for b in re.split("<[^>]+>", inner))
        expected = "\n".join(b for b in blocks if b)
        assert extract.main_text(page) == expected
        assert extract.main_text(page.replace("article>", "div>")) == expected


def test_odd_pages(spark):
    assert extract.main_text("just text &lt;b&gt;") == "just text <b>"
    assert extract.main_text("<p>unclosed <!-- comment") == "unclosed"
    deep = "<div>" * 50_000 + "deep" + "</div>" * 50_000
    df = spark.createDataFrame([(1, None), (1, ""), (None, "<nav>x</nav>"), (2, deep)],
                               "page_id long, html string")
    out = extract.extract_text(df, keep=("page_id",)).collect()
    assert sorted(r.n_chars for r in out) == [0, 0, 0, 4]
    assert extract.extract_text(df.limit(0), keep=("page_id",)).collect() == []


def test_edited_versions(spark, monkeypatch):
    monkeypatch.setattr(fingerprints, "BLOCK_ROWS", 15)
    docs = documents(spark)
    rows = sorted(((r.doc_id, r.text or "") for r in docs.collect()),
                  key=lambda r: (r[0] is None, -(r[0] or 0), r[1].encode()))
    expected = []
    for i, (doc, text) in enumerate(rows):
        after, third = rows[(i + 1) % len(rows)][1], len(text) // 3
        edited = text[:len(text) - third] + after[:third]
        expected.append((doc, len(text), hashlib.sha256(edited.encode()).hexdigest()))
    found = fingerprints.compare_edited(docs)
    assert as_rows(found.select("doc_id", "n_chars", "edited_sha256")) == sorted(expected, key=str)
    long = found.where("n_chars > 600").agg(F.avg("near_edited"), F.avg("near_next")).first()
    assert long[0] > 0.5 > 0.35 > long[1]
    assert fingerprints.compare_edited(docs.limit(0)).count() == 0


def test_near_fingerprints_match_all_pairs(spark, monkeypatch):
    rng = random.Random(1)
    prints = {fingerprints.simhash(" ".join(rng.choices("abcdefghij", k=30))).tobytes()
              for _ in range(20)}
    for p in list(prints):
        for flips in (1, 3, 4):
            bits = np.frombuffer(p, np.uint8).copy()
            for bit in rng.sample(range(fingerprints.BITS), flips):
                bits[bit // 8] ^= 1 << bit % 8
            prints.add(bits.tobytes())
    texts = sorted(p.hex() for p in prints)
    expected = [(a, b, d) for i, b in enumerate(texts) for a in texts[:i]
                if (d := (int(a, 16) ^ int(b, 16)).bit_count()) <= 5]
    df = spark.createDataFrame([(t,) for t in [*texts, texts[0], None]], "fingerprint string")
    assert as_rows(fingerprints.near_fingerprints(df, 5)) == sorted(expected, key=str)
    counts = Counter(p for a, b, _ in expected for p in (a, b))
    for size in (2000, 2):
        monkeypatch.setattr(fingerprints, "PART_PRINTS", size)
        assert dict(as_rows(fingerprints.near_counts(df, 5))) == counts


def test_documents_know_their_near_fingerprints(spark, data_root):
    rows = fingerprints.edited_fingerprints(spark, f"{data_root}/sf0.001").collect()
    prints = {int(r.fingerprint, 16) for r in rows}
    for r in rows:
        own = int(r.fingerprint, 16)
        assert r.n_near == sum(0 < (own ^ p).bit_count() <= fingerprints.RADIUS for p in prints)
