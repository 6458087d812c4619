import math
import os
import re
from collections import Counter, defaultdict

import numpy as np

import corpus_pipeline
from clearance.llm import language_mixture, minimax_shards, page_text, poisson_mixing, queries


def _smallest_maximum(sizes, shards):
    """Capacity of the best contiguous partition, by trying all capacities."""
    for capacity in range(max(sizes), sum(sizes) + 1):
        used, room = 1, capacity
        for s in sizes:
            if s > room:
                used, room = used + 1, capacity
            room -= s
        if used <= shards:
            return capacity


def test_shards_are_the_best_contiguous_partition(make_docs, spark):
    rows = [(i, "x" * (i * 7 % 23) + str(i % 50), "en", "a") for i in range(400)]
    docs = make_docs(rows)
    placed = minimax_shards.assign_shards(docs, 5).collect()
    by_text = defaultdict(set)
    sizes, slots = Counter(), defaultdict(list)
    for r in placed:
        by_text[r.size, r.text_crc32].add(r.shard)
        sizes[r.shard] += r.size
        slots[r.shard].append(r.slot)
    assert all(len(s) == 1 for s in by_text.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    groups = docs.selectExpr("xxhash64(text) h", "octet_length(text) + 1 s").groupBy("h").sum("s").orderBy("h").collect()
    assert max(sizes.values()) == _smallest_maximum([g[1] for g in groups], 5)


def test_shards_of_odd_and_empty_tables(odd_docs, make_docs):
    assert minimax_shards.assign_shards(odd_docs).count() == odd_docs.count()
    assert minimax_shards.assign_shards(make_docs([])).count() == 0


def _measures(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if counts[w] > 1 for k in range(5)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    symbols = len(re.findall(r"[#*$%&|<>]", text))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(covered)


def test_mixing_reaches_the_target_weights(make_docs, odd_docs):
    rows = [(i, f"text {i:05}", "en", "big" if i % 10 else "small") for i in range(8000)]
    docs = make_docs(rows)
    mixed = poisson_mixing.mix_sources(docs, {"big": 1, "small": 1})
    assert mixed.columns == docs.columns
    share = mixed.where("source = 'small'").count() / mixed.count()
    assert abs(share - 0.5) < 0.03 and abs(mixed.count() - 8000) < 400
    assert sorted(mixed.collect()) == sorted(poisson_mixing.mix_sources(docs.repartition(5), {"big": 1, "small": 1}).collect())
    poisson_mixing.mix_sources(odd_docs).collect()
    assert poisson_mixing.mix_sources(make_docs([])).count() == 0


def test_page_text_leaves_out_furniture():
    # made-up page with an unclosed paragraph and cut off at the end
    html = """<html><head><title>T</title><style>p{}</style><script>var a="</p>";</script></head><body>
    <nav><ul><li><a href="/">Home</a></li></ul></nav><div class="ad">Buy now, cheap.</div><article><h1>Fish &amp; chips</h1>
    <p><b>First</b> par<i>agraph</i>, long enough to be text.<br>New line. <p>Short one.</p>
    <aside>Read more</aside><p>Third paragraph, with a <a href="x">link</a>, and an end.</p></article>
    <div class="comments"><p>A reader's comment, long enough to be taken for text.</p></div><footer>&copy; me"""
    assert page_text.main_text(html) == (
        "Fish & chips First paragraph, long enough to be text. New line. Short one. Third paragraph, with a link, and an end."
    )
    assert page_text.main_text("") == "" and page_text.main_text("<p") == "" and page_text.main_text("Just text.") == "Just text."


#: A made-up paragraph of running text.
PARAGRAPH = "<p>" + "Stir the dough well, let it rest for an hour, and bake it until the crust is brown. " * 3 + "</p>"


def test_page_text_keeps_lists_and_tables_of_the_text():
    # made-up recipe; the table at the end is far from any paragraph
    parts = """<h2>Needed</h2><ul><li>100 g flour</li><li>2 eggs</li><li>salt</li></ul>{}<div><table><tr><th>Size</th><th>Time</th>
    <th>Heat</th><th>Rack</th></tr><tr><td>small</td><td>20</td><td>180</td><td>low</td></tr></table></div>
    <dl><dt>Keeps</dt><dd>2 days</dd></dl>""".format(PARAGRAPH)
    plain = " ".join(re.sub("<[^>]*>", " ", PARAGRAPH + parts).split())
    for page in ("<article>{}</article>", "<main><div>{}</div></main>", "<div class='post'>{}</div>", "<article><div>{}</div></article>"):
        assert page_text.main_text(f"<html><body>{page.format(PARAGRAPH + parts)}</body></html>") == plain


def test_page_text_outside_articles():
    # made-up page whose text stands in a div, with teasers marked up as articles
    teaser = "<article><h3><a href='/x'>Soup</a></h3><p>Hot and quick.</p></article>"
    page = f"<html><body><main><div class='post'><h1>Bread</h1>{PARAGRAPH * 2}</div>{teaser * 3}</main></body></html>"
    for html in (page, page.replace("main>", "div>")):
        assert page_text.main_text(html) == " ".join(re.sub("<[^>]*>", " ", "Bread " + PARAGRAPH * 2).split())


def test_page_text_loses_no_part_of_the_text(spark):
    # made-up pages with unclosed elements, elements within words, formulas, and headings and lists of links
    inner = {
        PARAGRAPH + "<video src='x'>" + PARAGRAPH: PARAGRAPH * 2,
        PARAGRAPH + "<object data='x'><p>Fig<label>ure</label> 1: a par<x-mark>agraph</x-mark>, in full.</p>": PARAGRAPH + "Figure 1: a paragraph, in full.",
        f"{PARAGRAPH}<p>Here <math><mi>x</mi> = 2</math> holds, as is well known.</p>": PARAGRAPH + "Here x = 2 holds, as is well known.",
        f"<h2><a href='a'>Part one</a></h2>{PARAGRAPH}<ul><li><a href='b'>Rye</a></li><li><a href='c'>Oat</a></li></ul>{PARAGRAPH}":
            f"Part one {PARAGRAPH} Rye Oat {PARAGRAPH}",
    }
    pages = [(i, f"<html><body><article>{html}</article></body></html>", "x", None) for i, html in enumerate(inner)]
    pages += [(8, None, "x", None), (8, None, "x", None), (None, "<p>Hi</p>", "x", None), (9, "<script>never closed <p>text</p>", "x", None)]
    table = spark.createDataFrame(pages, "page_id long, html string, id string, text string")
    found = [(r.id, r.url, r.text) for r in page_text.extract_text(table).collect()]
    want = [(i, None, " ".join(re.sub("<[^>]*>", " ", text).split())) for i, text in enumerate(inner.values())]
    want += [(8, None, ""), (8, None, ""), (None, None, "Hi"), (9, None, "")]
    assert sorted(found, key=repr) == sorted(want, key=repr)
    assert page_text.extract_text(table.limit(0)).collect() == []


def test_marked_and_short_words_are_terms():
    from clearance.llm import toxicity
    from clearance.llm.word_pieces import Memory

    terms = {t: i for i, t in enumerate(dict.fromkeys(toxicity.word_terms("idiot")[:1] + toxicity.word_terms("git")))}
    model = toxicity.ToxicityModel(terms, [0] * len(terms), [0.0] * len(terms), 0.0, frozenset({"idio", "git"}))
    memory = Memory(lambda words: map(model.find, words))
    for word in ("idiot", "**idiot", "#idiot", "@idiot!", "...idiot", "git", "(git)"):
        assert model.present(memory, {word, "bread"}), word
    assert not model.present(memory, {"bread", "digit", "..."})


def test_languages(spark, sf001, make_docs, odd_docs):
    rows = queries.document_languages(spark, sf001).join(
        spark.read.parquet(os.path.join(sf001, "documents.parquet")), "doc_id"
    ).where("held_out and lang is not null").collect()
    assert sum(r.lang == r.lang_pred for r in rows) / len(rows) > 0.97
    model = language_mixture.learn_languages(odd_docs)
    found = language_mixture.identify_languages(odd_docs, model).collect()
    assert len(found) == odd_docs.count() and all(0 <= r.score <= 1 for r in found)
    assert {r.lang for r in found if r.id in (3, 4, 5)} == {"und"}
    nothing = language_mixture.learn_languages(make_docs([]))
    assert {r.lang for r in language_mixture.identify_languages(odd_docs, nothing).collect()} == {"und"}


def test_toxicity_on_held_out_documents(spark, sf001):
    folder = os.path.join(os.path.dirname(sf001), "sf0.1")
    scores = queries.toxicity_scores(spark, folder)
    rows = scores.join(spark.read.parquet(os.path.join(folder, "labels.parquet")), "doc_id").where("held_out").collect()
    caught = [r.predicted for r in rows if r.toxic]
    blamed = [r.predicted for r in rows if not r.toxic]
    assert sum(caught) / len(caught) > 0.85 and sum(blamed) / len(blamed) < 0.03


def test_toxicity_without_labels(spark, odd_docs):
    from clearance.llm import toxicity

    model = toxicity.learn_toxicity(odd_docs, spark.createDataFrame([], "doc_id long, toxic int"))
    scores = toxicity.score_toxicity(odd_docs, model).collect()
    assert len(scores) == odd_docs.count() and all(r.score < 0.5 for r in scores)


def test_documents_stay_when_no_language_is_known(spark, make_docs):
    docs = make_docs([(1, "Un chat gris.", None, "a"), (2, "日本語", None, "a"), (3, "12 !", None, "a"), (4, None, None, "a")])
    kept = corpus_pipeline.keep_known_languages(spark, docs, "")
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {1, 2}


def test_pipeline(spark, odd):
    packed = corpus_pipeline.run(spark, odd)
    assert packed.count() > 0 and packed.where("length & (length - 1) != 0").count() == 0


def test_copies_follow_the_poisson_distribution(make_docs, odd_docs):
    docs = make_docs([(i, f"text {i:06}", "en", "a" if i < 3000 else "b") for i in range(12_000)])
    mixed = poisson_mixing.mix_sources(docs, {"a": 3, "b": 1}, copy_col="copy")
    copies = Counter(r.doc_id for r in mixed.collect())
    rates = {r.source: r.rate for r in poisson_mixing.repetition_rates(docs, {"a": 3, "b": 1}).collect()}
    for source, ids in (("a", range(3000)), ("b", range(3000, 12_000))):
        drawn = Counter(copies[i] for i in ids)
        for k in range(6):
            want = len(ids) * math.exp(-rates[source]) * rates[source] ** k / math.factorial(k)
            assert abs(drawn[k] - want) < 5 * math.sqrt(want) + 3
    # repeated rows draw alike, rows with nulls take part, and a source without a weight goes
    odd = poisson_mixing.mix_sources(odd_docs.unionByName(odd_docs), {"a": 1, None: 1}, copy_col="copy").collect()
    per = Counter((r.doc_id, r.text, r.source, r.copy) for r in odd)
    assert odd and not any(n % 2 for n in per.values()) and {r.source for r in odd} <= {"a", None}


def test_votes_that_agree_raise_the_probability():
    from clearance.llm import toxicity

    # made-up votes of three voters: the first two are right nine times in ten, the third fires at random
    rng = np.random.default_rng(2)
    toxic = rng.random(40_000) < 0.1
    fires = np.stack([np.where(rng.random(40_000) < 0.9, toxic, ~toxic), np.where(rng.random(40_000) < 0.9, toxic, ~toxic), rng.random(40_000) < 0.3])
    votes = (fires * np.array([1, 2, 4])[:, None]).sum(0)
    posterior = toxicity.vote_posteriors(np.bincount(votes, minlength=8), np.array([[0.2, 0.7], [0.2, 0.7], [0.3, 0.4]]), 0.2)
    true = np.array([toxic[votes == v].mean() for v in range(8)])
    # voters that agree by chance are trusted a little less than they deserve
    assert np.abs(posterior - true).max() < 0.2
    assert posterior[[3, 7]].min() > 0.9 and posterior[[0, 4]].max() < 0.02


def test_classifier_follows_soft_labels():
    from clearance.llm import toxicity

    rows = [np.array([0]), np.array([1]), np.array([0, 1]), np.array([], int)] * 50
    weights, constant = toxicity.fit_classifier(rows, np.array([0.9, 0.1, 0.5, 0.5] * 50), 2, rounds=3000)
    scores = [1 / (1 + math.exp(-constant - weights[r].sum())) for r in rows[:4]]
    assert np.allclose(scores, [0.9, 0.1, 0.5, 0.5], atol=0.05)


def test_pipeline_stages_of_odd_and_empty_tables(spark, odd_docs, make_docs):
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, odd_docs, "")
        assert kept.columns == odd_docs.columns, name
        assert {r.text for r in kept.collect()} <= {r.text for r in odd_docs.collect()}
        assert stage(spark, make_docs([]), "").count() == 0, name
    packed = corpus_pipeline.pack(spark, odd_docs, "")
    assert packed.count() > 0
