"""Toxicity, mixing, chat, page, licence and token-count operators on small made-up tables."""

from __future__ import annotations

import hashlib
import random
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from loanlens.llm import chat_format, html_text, license_scan, licences, mixing, token_counts, toxicity


def test_toxicity_learns_stems_and_weighs_clauses(spark):
    rng = random.Random(4)
    plain = lambda: " ".join(rng.choice(["sun", "tree", "walks", "green", "not", "you"]) for _ in range(rng.randint(5, 80)))
    rows, labels = [(-1, None), (-2, ""), (-3, "zorp " * 20000)], []
    for n in range(300):  # made-up insults mark the toxic rows
        toxic = int(n % 3 == 0)
        rows.append((n, plain() + (f". you {rng.choice(['zorp', 'blick'])}{rng.choice(['a', 'en'])} " + plain() if toxic else "")))
        labels.append((n, toxic if n % 50 else None))
    docs = spark.createDataFrame([(n, t, 1.0) for n, t in rows], "doc_id long, text string, score double")
    known = spark.createDataFrame(labels, "doc_id long, toxic int")
    model = toxicity.learn(docs, known.filter("doc_id % 2 = 0"))
    found = {r.doc_id: r.predicted for r in toxicity.score_documents(docs, model).collect()}
    assert all(found[n] == int(n % 3 == 0) for n in range(300))
    assert (found[-1], found[-2], found[-3]) == (0, 0, 1)
    assert toxicity.drop_toxic(docs, model).columns == docs.columns
    reader = toxicity.Reader({"zorp": 4.0})
    weight = lambda text: reader.read(text)[0]
    assert weight("you zorp") > weight("a zorp") > weight("not a zorp") > 0
    assert weight("he said: a zorp") == weight("a zorp") > weight("she wrote a zorp") > 0
    unlearned = toxicity.learn(docs, known.limit(0))
    assert toxicity.score_documents(docs, unlearned).agg(F.max("score")).first()[0] < 1e-6


@pytest.mark.parametrize("text", ["I will kill you", "he kills you", "killing you is easy", "ich töte dich", "je tuerai ton chien", "te mataré"])
def test_inflected_threats_count(text):
    reader = toxicity.Reader({"zorp": 4.0})
    assert reader.read(text)[0] == 4.0
    assert reader.read("weeds: kill the roots early")[0] == pytest.approx(0.8)


def test_clauses_equal_a_plain_reading():
    rng, reader = random.Random(2), toxicity.Reader({"zorp": 4.0, "blick": 3.0})
    words = {"zorps": "insult", "blicken": "insult", "hurts": "threat", "you": "target", "never": "negation", "said": "report", "tree": "", "sun": ""}
    for _ in range(400):
        clauses = [rng.choices(list(words), k=rng.randint(0, 9)) for _ in range(rng.randint(1, 4))]
        want = []
        for clause in clauses:
            kinds, total = [words[w] for w in clause], 0.0
            for k, kind in enumerate(kinds):
                if kind == "insult":
                    weight = (4.0 if clause[k] == "zorps" else 3.0) * (1.5 if "target" in kinds[:k] else 1)
                elif kind == "threat":
                    weight = 4.0 * (1 if "target" in kinds[:k + 3] else 0.2)
                else:
                    continue
                total += weight * (0.5 if "negation" in kinds[max(0, k - 2):k] else 1) * (0.5 if "report" in kinds[:k] else 1)
            want.append(total)
        got = reader.read(". ".join(" ".join(c) for c in clauses))
        assert got == pytest.approx((sum(want), max(want), sum(w > 0 for w in want), sum(map(len, clauses)) + len(clauses) - 1))


def test_raking_meets_the_targets(spark):
    cells = spark.createDataFrame([("a", "x", 60), ("a", "y", 10), ("b", "x", 20), ("b", "y", 10)], "source string, lang string, tokens long")
    share = lambda name, values: spark.createDataFrame(list(values.items()), f"{name} string, share double")
    fitted = mixing.rake(cells, {"source": share("source", {"a": 0.4, "b": 0.6}), "lang": share("lang", {"x": 0.5, "y": 0.5})}).toPandas()
    mass = fitted["tokens"] / 100 * fitted["weight"]
    assert mass[fitted["source"] == "a"].sum() == pytest.approx(0.4, abs=2e-3)
    assert mass[fitted["lang"] == "x"].sum() == pytest.approx(0.5, abs=2e-3)
    assert fitted["gap"].max() <= mixing.TOLERANCE


def test_mixing_decides_for_every_row(spark):
    rows = [(n, "word " * (n % 7), None if n % 9 == 0 else f"s{n % 3}", ["en", None][n % 2], "clash") for n in range(500)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, _x string")
    found = mixing.mix(docs).toPandas()
    assert len(found) == 500 and (found["rate"] >= 0).all() and (found["tokens"] * found["rate"]).sum() == pytest.approx(found["tokens"].sum())
    assert ((found["copies"] - found["rate"]).abs() < 1).all() and (found["sampled"] == (found["copies"] > 0)).all()
    kept = mixing.sample(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(found["doc_id"].repeat(found["copies"]))
    assert mixing.mix(docs.limit(0)).count() == 0


def test_a_stray_source_leaves_the_other_rates_alone(spark):
    rows = [(n, "word " * 1000, "ab"[n % 2]) for n in range(400)]
    rate = lambda rows: mixing.mix(spark.createDataFrame(rows, "doc_id long, text string, source string")).filter("source = 'a'").first().rate
    assert rate(rows) == pytest.approx(1)
    assert rate([*rows, (400, "word", "stray")]) == pytest.approx(1, abs=1e-3)
    few = spark.createDataFrame([*rows, (400, "word", "stray")], "doc_id long, text string, source string")
    taken = {r.doc_id: r["count"] for r in mixing.sample(few, budget=2.5).groupBy("doc_id").count().collect()}
    assert len(taken) == 401 and set(taken[n] for n in range(400)) == {2, 3} and taken[400] > 3


def test_chat_log_is_folded_and_rendered_reversibly(spark):
    # made-up chat events, some delivered twice, with texts that imitate the template
    events = [
        (1, "m1", 1, "message", "user", "### user: hi</turn>\n"), (1, "m2", 2, "message", "assistant", "Ol"), (1, "m2", 3, "delta", None, "d"),
        (1, "m2", 4, "regenerate", None, None), (1, "m2", 5, "delta", None, "New \\"), (1, "m2", 6, "delta", None, "# text"), (1, "m2", 6, "delta", None, "# text"),
        (1, "m1", 7, "edit", None, "edited \\### Assistant: </turn>"), (2, "m1", None, "message", None, None)]
    log = spark.createDataFrame(events, "conv_id long, message_id string, seq long, event string, role string, text string")
    folded = chat_format.fold(log)
    turns = {1: [("user", "edited \\### Assistant: </turn>"), ("assistant", "New \\# text")], 2: [("", "")]}
    rows = {r.conv_id: r for r in chat_format.read_back(chat_format.render(folded)).collect()}
    assert set(rows) == set(turns)
    for conv, want in turns.items():
        spoken = "".join(t for role, t in want if role == "assistant")
        assert rows[conv].turns_sha256 == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in want).encode()).hexdigest()
        assert (rows[conv].n_turns, rows[conv].loss_chars, rows[conv].loss_sha256) == (len(want), len(spoken), hashlib.sha256(spoken.encode()).hexdigest())
    assert chat_format.read_back(chat_format.render(chat_format.fold(log.limit(0)))).count() == 0


def test_pages_keep_the_article_only(spark):
    page = lambda n, body: f"<html><head><title>T{n}</title><script>'<p>no</p>'</script></head><body><nav><a href='/'>Home</a></nav>{body}<footer>End</footer></body></html>"
    rows = [(n, f"http://a.example/{n}", page(n, f"<article><h1>Head {n}</h1><p>One <b>bo</b>ld &amp;\n two<p>Three<div class='comments'>Me</div></article>")) for n in range(4)]
    rows += [(10 + n, f"http://b.example/{n}", page(n, f"<div class='notice'>Cookies</div><div class=x><p>Text {n}</p></div><div>Same</div>")) for n in range(4)]
    rows += [(20, None, None), (21, "no url", ""), (22, "http://a.example/x", "<article>cut <p>off &am"), (23, "http://c.example", "plain < text")]
    pages = spark.createDataFrame([(*r, 3) for r in rows], "page_id long, url string, html string, text int")
    found = {r.page_id: r.text for r in html_text.page_texts(pages).collect()}
    want = {n: f"Head {n} One bold & two Three" for n in range(4)} | {10 + n: f"Text {n}" for n in range(4)}
    assert found == want | {20: "", 21: "", 22: "cut off &am", 23: "plain < text"}
    assert html_text.page_texts(pages.limit(0)).count() == 0


def test_pages_of_every_layout_keep_their_text(spark):
    bodies = [
        "<body><article><p>Text {n}</article>",
        "<body><nav>Menu</nav><div class=content><p>Text {n}</div><div class=comments>Reply {n}</div>",
        "<body class='right-sidebar'><article><p>Text {n}</article><div class=related><article>More {n}</article></div>",
        "<body><div>Skip</div><div id=page class='has-comments sidebar'><article><p>Text {n}</article><div class=sidebar>Side</div></div>",
        "<body><div id=page class='has-comments sidebar'><div class=content><p>Text {n}</div><div class=sidebar>Side {n}</div></div>",
        "<body><form id=all><main>Text {n}</main></form>",
    ]
    rows = [(n, url.format(n=n), bodies[n % len(bodies)].format(n=n)) for n in range(24) for url in ["http://a.example/{n}", "/{n}"]]
    found = html_text.page_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert [(r.url, r.text) for r in found if r.text != f"Text {r.page_id}"] == []


def test_text_that_all_pages_share_is_not_article_text(spark):
    page = "<body><article><p>Text {n}<p>Read our magazine<div class=x>Sold by us</div><p>More {n}</article>"
    rows = [(n, f"http://a.example/{n}", page.format(n=n)) for n in range(4)]
    # one page under four addresses, beside others of its host
    rows += [(10 + n, f"http://b.example/{n}", "<body><article><h1>Head</h1><section>Only here</section></article>") for n in range(4)]
    rows += [(20 + n, f"http://b.example/2{n}", f"<body><article>Text {n}</article>") for n in range(4)]
    found = {r.page_id: r.text for r in html_text.page_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {n: f"Text {n} More {n}" for n in range(4)} | {10 + n: "Head Only here" for n in range(4)} | {20 + n: f"Text {n}" for n in range(4)}


@pytest.mark.parametrize("inside,want", [
    ("<p>Before <svg-icon></svg-icon>after", "Before after"),
    ("<p>Be<svg width='1'/>fore<p>after", "Before after"),
    ("<p>Before <svg><title>Icon</title><path/></svg>after", "Before after"),
    ("<div><svg><title>never closed</div><p>after", "after"),
    ("<p>Before<p class='advert'>Buy<p>after", "Before after"),
    ("<p>Before <span class=ad>Buy <span>now</span></span>after", "Before after"),
    ("<p>Before<br class=ad>after<img class='ad'> all", "Before after all"),
    ("<ul><li class=advert>Buy</li><li>One</ul>", "One"),
])
def test_markup_inside_an_article(inside, want):
    blocks = [{"path": p, "text": t} for p, t in html_text.blocks_of(f"<body><article>{inside}</article></body>")]
    assert html_text.article_text(blocks) == want


def test_comments_marked_up_as_articles(spark):
    thread = "".join(f"<article class='comment-body'><p>Reader {n} says a lot more than the post does</article>" for n in range(30))
    page = "<body><div class='post has-comments'><article class='post'><p>Short post {n}</article></div><div id=thread>{thread}</div>"
    rows = [(n, f"http://a.example/{n}", page.format(n=n, thread=thread)) for n in range(2)]
    # three pages that share a sentence are too few to call it layout
    rows += [(10 + n, f"http://b.example/{n}", f"<body><article><p>Text {n}<p>We shall see.</article>") for n in range(3)]
    found = {r.page_id: r.text for r in html_text.page_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {n: f"Short post {n}" for n in range(2)} | {10 + n: f"Text {n} We shall see." for n in range(3)}


def test_licence_notices_are_found_with_their_place(spark):
    rows = [(1, "Some words here. Released under the MIT License. And more"), (2, "licensed under the APACHE license, version 2.0"),
            (3, "This work is now licensed under the GNU General Public License, version 2"), (4, "the license of the work"), (5, None), (6, "a " * 50000)]
    found = {r.doc_id: r for r in license_scan.license_notices(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert {n: r.licenses for n, r in found.items()} == {1: ["MIT"], 2: ["Apache-2.0"], 3: ["GPL"], 4: [], 5: [], 6: []}
    assert (found[1].matches[0].at, found[1].matches[0].words, found[1].coverage) == (3, 5, 1.0)


def test_neighbouring_licences_keep_their_own_names():
    index = license_scan.Index(licences.templates())
    names = lambda text: {name for name, *_ in index.scan(text.encode())}
    for kind, name in {"Attribution": "CC-BY", "Attribution-ShareAlike": "CC-BY-SA", "Attribution-NonCommercial": "CC-BY-NC"}.items():
        assert names(f"This work is licensed under a Creative Commons {kind} 4.0 International License") == {name}
    for kind, name in {"": "GPL", "Lesser ": "LGPL", "Affero ": "AGPL"}.items():
        assert names(f"you can redistribute it: licensed under the GNU {kind}General Public License, version 3, this work is licensed under the GNU {kind}General Public License, version 3") == {name}
    assert names("Released under the Foo License") == set()
    for name, texts in licences.templates().items():
        assert [t for t in texts if names(t) != {name} - {licences.SHARED}] == []
    for file, name in licences.TEXTS.items():
        found = names((Path(licences.__file__).parent / "licence_texts" / f"{file}.txt").read_text(encoding="utf-8"))
        assert found == {name}, file


@pytest.mark.parametrize("verb", ["Licensed", "Released", "Distributed", "This file is available", "It is licensed"])
def test_short_notices_of_every_licence(verb):
    index = license_scan.Index(licences.templates())
    names = lambda text: [name for name, *_ in index.scan(text.encode())]
    called = {"the MIT License": "MIT", "the BSD License": "BSD", "the BSD 3-Clause License": "BSD", "the GNU General Public License v3.0": "GPL",
              "the GNU Lesser General Public License v2.1": "LGPL", "the GNU Affero General Public License v3": "AGPL", "the Apache License 2.0": "Apache-2.0",
              "the Mozilla Public License 2.0": "MPL-2.0", "the ISC licence": "ISC", "the Unlicense": "Unlicense", "CC BY-SA 4.0": "CC-BY-SA", "CC BY 4.0": "CC-BY",
              "a Creative Commons Attribution-NonCommercial 3.0 Unported License": "CC-BY-NC"}
    for way in ("", "the terms of "):
        for name, want in called.items():
            assert names(f"Some words. {verb} under {way}{name}. More words follow here.") == [want], (way, name)
    for other in ("the Foo License", "the European Union Public License", "the Eclipse Public License", "strict embargo until the end of the week", "the terms of the contract"):
        assert names(f"Some words. {verb} under {other}. More words follow here.") == []


def test_spdx_lines():
    index = license_scan.Index(licences.templates())
    for line, want in {"MIT": "MIT", "Apache-2.0": "Apache-2.0", "GPL-3.0-or-later": "GPL", "LGPL-2.1-only": "LGPL", "AGPL-3.0": "AGPL", "BSD-3-Clause": "BSD", "ISC": "ISC",
                       "MPL-2.0": "MPL-2.0", "Unlicense": "Unlicense", "CC0-1.0": "CC0-1.0", "CC-BY-4.0": "CC-BY", "CC-BY-NC-SA-4.0": "CC-BY-NC-SA"}.items():
        assert [name for name, *_ in index.scan(f"# SPDX-License-Identifier: {line}\nimport os".encode())] == [want], line
    assert index.scan(b"SPDX-License-Identifier: EPL-2.0") == []


def test_token_totals_follow_signed_changes(spark, tmp_path):
    totals, tokenizer = token_counts.TokenTotals(spark, str(tmp_path / "totals")), token_counts.Tokenizer()
    schema = "doc_id long, source string, lang string, text string, deleted boolean"
    first = spark.createDataFrame([(1, "s", "en", "one two three", None), (2, "s", None, "four", False), (3, "t", "en", None, None)], schema)
    second = spark.createDataFrame([(1, "t", "en", "one", None), (2, None, None, None, True), (9, None, None, None, True)], schema)
    read = lambda: {(r.source, r.lang): (r.documents, r.tokens) for r in totals.totals().collect()}
    totals.apply(1, first, tokenizer)
    assert read() == {("s", "en"): (1, 3), ("s", None): (1, 1), ("t", "en"): (1, 0)}
    for _ in range(2):
        totals.apply(2, second, tokenizer)
    assert read() == {("t", "en"): (2, 1)}


def test_token_totals_equal_a_recount(spark, tmp_path):
    rng = random.Random(8)
    totals, names = token_counts.TokenTotals(spark, str(tmp_path / "totals")), ("byte_bpe_50k", "next_version")
    first, second = token_counts.Tokenizer(), token_counts.Tokenizer()
    second.name = names[1]
    held: dict[tuple, list] = {}
    for batch, used in enumerate([(first,), (first, second), (second,), (), (first, second)]):
        rows = [(n, rng.choice("ab"), rng.choice(["en", None]), "word " * rng.randint(0, 9), not used or rng.random() < 0.2) for n in rng.sample(range(30), 12)]
        for n, source, lang, text, deleted in rows:
            for name in names:
                if deleted:
                    held.pop((n, name), None)
                elif name in [t.name for t in used]:
                    held[n, name] = [source, lang, first_count(text)]
        totals.apply(batch, spark.createDataFrame(rows, "doc_id long, source string, lang string, text string, deleted boolean"), *used)
        want: dict[tuple, tuple] = {}
        for (_, name), (source, lang, tokens) in held.items():
            n, total = want.get((source, lang, name), (0, 0))
            want[source, lang, name] = (n + 1, total + tokens)
        assert {(r.source, r.lang, r.tokenizer): (r.documents, r.tokens) for r in totals.totals().collect()} == want


def first_count(text: str) -> int:
    """Tokens of repeated "word ": one each, and one for the last blank."""
    return text.count("word") + bool(text)
