"""Quality, decontamination, language and URL reputation."""

import os
import random

import numpy as np
from pyspark.sql import functions as F

from roofatlas.llm import decontaminate, language, quality, tables, url_reputation


def test_accuracies_of_heuristics_are_recovered():
    rng = np.random.default_rng(1)
    truth = np.where(rng.random(20_000) < 0.8, 1, -1)
    rates = np.array([0.95, 0.9, 0.85, 0.75])
    votes = np.where(rng.random((20_000, 4)) < rates, truth[:, None], -truth[:, None]) * (rng.random((20_000, 4)) < 0.8)
    patterns, which, counts = np.unique(votes, axis=0, return_inverse=True, return_counts=True)
    good = quality.estimate(patterns, counts.astype(float))[which.ravel()]
    assert ((good > 0.5) == (truth == 1)).mean() > 0.95


def test_quality_agrees_with_labels_it_never_saw(spark, mid_dir):
    judged = quality.judged_documents(spark, mid_dir).join(tables.read(spark, mid_dir, "labels"), "doc_id")
    right = judged.groupBy("quality").agg(F.avg((F.col("keep") == (F.col("quality") == 1)).cast("double")).alias("share"))
    shares = {r.quality: r.share for r in right.collect()}
    assert shares[1] > 0.97 and shares[0] > 0.9


def test_quality_of_odd_rows(documents):
    prose = "The cat sat on the mat and looked at a bird in the old tree by the small river for an hour."
    docs = documents((1, None), (2, ""), (3, " \n"), (4, "x"), *[(k, f"{prose} {k}") for k in range(10, 40)])
    kept = {r.doc_id for r in quality.good_texts(docs).collect()}
    assert not kept & {1, 2, 3} and kept >= set(range(10, 40))
    assert quality.good_texts(docs.limit(0)).count() == 0


def brute_alignment(a, b):
    """Smith-Waterman by the textbook."""
    h = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
    for i, x in enumerate(a, 1):
        for j, y in enumerate(b, 1):
            h[i][j] = max(0, h[i - 1][j - 1] + (2 if x == y else -1), h[i - 1][j] - 1, h[i][j - 1] - 1)
    return max(map(max, h)) / (2 * len(a))


def test_alignment_equals_the_textbook():
    rng = random.Random(2)
    for _ in range(200):
        a, b = ([rng.choice("abcd") for _ in range(rng.randint(1, 15))] for _ in range(2))
        assert decontaminate.alignment(a, b) == brute_alignment(a, b)


def test_copies_and_edited_copies_of_items_are_found(spark, documents):
    rng = random.Random(3)
    word = lambda: "".join(rng.choice("aeiorstnlm") for _ in range(6))
    items = [[word() for _ in range(40)] for _ in range(5)]
    benchmark = spark.createDataFrame(
        [*((k, " ".join(i)) for k, i in enumerate(items)), (9, " ".join(items[0])), (7, None), (8, "too short")], "item_id bigint, text string"
    )
    other = lambda n: " ".join(word() for _ in range(n))
    edited = [word() if k % 6 == 5 else w for k, w in enumerate(items[1]) if k != 20]
    rows = [(1, f"{other(50)} {' '.join(items[0]).upper()}. {other(9)}"), (2, f"{other(50)} {' '.join(edited)} {other(5)}"), (3, other(300)), (4, None), (5, ""), (6, f"{other(40)} {' '.join(items[2][:5])} {other(40)}")]
    copies = [(k, f"{other(20)} {' '.join(items[3])} {other(20)}") for k in range(100, 160)]  # one item in most texts
    docs = documents(*rows, *copies, rows[0])
    found = decontaminate.contaminated(docs, benchmark).collect()
    assert sorted({(r.doc_id, r.item_id) for r in found}) == [(1, 0), (2, 1), *((k, 3) for k in range(100, 160))]
    assert {r.doc_id: r.score for r in found}[1] == 1.0 and 0.5 < {r.doc_id: r.score for r in found}[2] < 1
    clean = decontaminate.clean(docs, benchmark)
    assert clean.columns == docs.columns and sorted(r.doc_id for r in clean.collect()) == [3, 4, 5, 6]
    assert decontaminate.clean(docs, benchmark.limit(0)).count() == docs.count()
    assert decontaminate.contaminated(docs.limit(0), benchmark).count() == 0


def test_items_are_found_whatever_their_ids(spark, documents):
    items = [" ".join(f"{name}{k}" for k in range(30)) for name in ("first", "second", "third", "fourth", "fifth")]
    benchmark = spark.createDataFrame([*zip((None, None, 4, 4, -1), items)], "item_id bigint, text string")
    docs = documents(*enumerate(items), (9, "none of them"))
    found = decontaminate.contaminated(docs, benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(0, None), (1, None), (2, 4), (3, 4), (4, -1)} and len(found) == 5
    assert [r.doc_id for r in decontaminate.clean(docs, benchmark).collect()] == [9]


def test_forward_sum_equals_all_segmentations():
    path = language.vocabulary_file()
    ranks = language.pieces(path)
    rng = np.random.default_rng(5)
    chances = rng.random((2, len(ranks)))
    chances /= chances.sum(axis=1, keepdims=True)
    scorer = language.Scorer(chances, path)
    scorer.learn_words({"thé", "the", "then", "a"})

    def total(rest, own):
        return 1.0 if not rest else sum(own[ranks[rest[:k]]] * total(rest[k:], own) for k in range(1, len(rest) + 1) if rest[:k] in ranks)

    for word in ("thé", "the", "then", "a"):
        coded = b" " + word.encode()
        expected = [np.log(total(coded, own)) + len(coded) * np.log(language.BYTE_FACTOR) for own in chances]
        assert np.allclose(scorer.logs[scorer.row[word]], expected)


def test_rare_letters_keep_a_score_however_much_was_learned():
    path = language.vocabulary_file()
    counts = np.full((2, len(language.pieces(path))), language.SMOOTHING)
    counts[0, 100] = counts[1, 200] = 1e12
    scorer = language.Scorer(counts / counts.sum(axis=1, keepdims=True), path)
    for text in ("\U0001e900" * 16, "\ua4d0" * 16, "\U0001e900" * 16 + " and then"):
        found = scorer.score([text])[0]
        assert abs(found.sum() - 1) < 1e-9 and (found > 0).all()


def test_held_out_languages(spark, mid_dir):
    found = language.document_languages(spark, mid_dir).where("held_out").join(tables.read(spark, mid_dir, "documents"), "doc_id")
    right, rows = found.where("lang is not null").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("double")), F.count("*")).first()
    assert rows > 100 and right > 0.97


def test_languages_of_odd_rows(documents):
    docs = documents((1, "der die und das", "de", None), (2, "the of and this", "en", None), (3, None, "en", None), (4, "12 !", None, None), (5, "und der " + "x" * 100_000, None, None), (6, "der und", None, None))
    model = language.learn(docs)
    found = {r.doc_id: r.f for r in docs.select("doc_id", language.identify(F.col("text"), model).alias("f")).collect()}
    assert sorted(model) == ["de", "en"]
    assert (found[3].lang, found[4].lang, found[3].score) == ("und", "und", 0.0)
    assert found[6].lang == "de" and 0.5 < found[6].score <= 1 and found[5].lang in model
    none = docs.select(language.identify(F.col("text"), {}).alias("f")).select("f.lang").distinct().collect()
    assert [r.lang for r in none] == ["und"]


def test_urls_and_rules(spark):
    urls = {
        1: ("HTTP://A.Example.NET/en/x?y#z", "a.example.net", "/en/x", "example.net/en/", "allow"),
        2: ("https://Ünet.net#/en/", "Ünet.net", "", None, "allow"),
        3: ("https://example.net/fr/", "example.net", "/fr/", "net/", "block"),
        4: ("x://notexample.com/de/://b.com/", "notexample.com", "/de/://b.com/", None, "allow"),
        5: ("x://example.com/de/?q", "example.com", "/de/", "example.com/de/", "block"),
        6: (None, "", "", None, "allow"),
        7: ("no scheme/de/", "", "", None, "allow"),
        8: ("a://w.org/fr/a\nb", "w.org", "/fr/a\nb", "org/fr/", "allow"),
    }
    pages = spark.createDataFrame([(k, u[0], None, "x") for k, u in urls.items()], "page_id bigint, url string, bad boolean, host string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_reputation.judge(pages).collect()}
    assert got == {k: u[1:] for k, u in urls.items()}
    assert url_reputation.judge(pages.limit(0)).count() == 0


def test_reputation_is_drawn_towards_the_domain(spark):
    hosts = {"bad.one.org": (200, 180), "good.one.org": (200, 2), "few.one.org": (1, 1), "a.two.com": (300, 6), "b.two.com": (300, 3)}
    rows = [(h, k < bad) for h, (n, bad) in hosts.items() for k in range(n)] + [("silent.two.com", None)]
    found = {r.host: r for r in url_reputation.reputations(spark.createDataFrame(rows, "host string, bad boolean")).collect()}
    assert found["bad.one.org"].bad_share_bound > 0.8 and found["good.one.org"].bad_share < 0.1
    assert 0.3 < found["few.one.org"].bad_share < 1 and found["few.one.org"].bad_share_bound < 0.5
    assert found["silent.two.com"].bad_share < found["few.one.org"].bad_share
    assert all(r.bad_share_bound <= r.bad_share for r in found.values())


def test_outcomes_of_pages(spark):
    pages = {
        "": None, "<script>var a = 1;</script><p> </p>": None, "<p>A page with a few plain words.</p>": False,
        "<p>Buy now!!! cheap$$$ here</p>": True, "<td>one | two | three | four | five</td>": True, "<p>the the the the same word</p>": True,
    }
    rows = spark.createDataFrame([*[(h,) for h in pages], (None,)], "html string")
    found = {r.html: r.bad for r in rows.select("html", url_reputation.looks_bad(F.col("html")).alias("bad")).collect()}
    assert found == pages | {None: None}


def test_outcomes_of_pages_agree_with_labels(spark, mid_dir):
    """The number in a page's path is the document that it shows."""
    shown = F.expr(r"try_cast(regexp_extract(url, '://[^/]*/[a-z]+/([0-9]+)', 1) as bigint)").alias("doc_id")
    pages = tables.read(spark, mid_dir, "pages").select(shown, url_reputation.looks_bad(F.col("html")).alias("bad"))
    shares = {r.quality: r.share for r in pages.join(tables.read(spark, mid_dir, "labels"), "doc_id").groupBy("quality").agg(F.avg(F.col("bad").cast("double")).alias("share")).collect()}
    assert shares[0] > 0.9 and shares[1] < 0.02


def test_data_folder_is_given():
    assert os.environ["TEST_DATA_DIR"]
