"""Each corpus operator on small made-up rows: nulls, empty texts, repeats, empty tables, clashing columns.

All names, addresses, numbers and insults in these texts are made up for the tests.
"""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections import Counter

import numpy as np
import pandas as pd
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from skuflow.llm import (
    decontamination, graph, language, mixing, page_text, personal_data, queries, search, simhash, token_store, toxicity, warc,
)

PROSE = "the quick brown fox jumps over the lazy dog while seven green birds watch from an old stone wall near town"


def docs(spark, *texts, first=0):
    return spark.createDataFrame([(first + i, t) for i, t in enumerate(texts)], "doc_id long, text string")


def test_fingerprints_and_groups_match_a_plain_version(spark):
    texts = [PROSE, PROSE, PROSE.upper(), PROSE + " again", None, " ", "two words", "É é", "x " * 3000, PROSE[::-1]]
    found = {r["doc_id"]: r for r in simhash.near_duplicates(docs(spark, *texts).withColumn("print", F.lit(1))).collect()}
    prints = []
    for text in texts:
        words = (text or "").encode().lower().split()
        hashes = [xxhash.xxh64_intdigest(b" ".join(words[i : i + 3]), 42) for i in range(max(1, len(words) - 2))] if words else []
        prints.append(sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)))
    group = list(range(len(texts)))
    for _ in texts:
        group = [min(group[j] for j, q in enumerate(prints) if (p ^ q).bit_count() <= 3) for p in prints]
    assert [found[i]["fingerprint"] for i in range(len(texts))] == [f"{p:016x}" for p in prints]
    assert [found[i]["component_id"] for i in range(len(texts))] == group
    assert simhash.near_duplicates(docs(spark).limit(0)).count() == 0
    assert simhash.drop_near_duplicates(docs(spark, PROSE, PROSE, None)).count() == 2


def test_crowded_buckets_in_parts_give_the_same_links(spark):
    chain = [sum(1 << b for b in range(n)) for n in range(0, 40, 2)]
    prints = spark.createDataFrame(list(enumerate(chain)), "node long, print long")
    for part in (3, 4096):
        groups = graph.connected_components(simhash.close_links(prints, bucket_part=part)).collect()
        assert {r["component"] for r in groups} == {0} and len(groups) == len(chain)


def test_token_store_round_trip(spark, tmp_path):
    texts = ["Hello, world! it's 5 o'clock.\nNew  line ", None, "", "é\t<|endoftext|> x", "word " * 5000, "Hello", " a \n\nb  c\n", "\n\n x\ny 日本 \u0558 ."]
    token_store.write_store(docs(spark, *texts).withColumn("part", F.lit("taken")), str(tmp_path / "store"))
    rows = token_store.read_store(spark, str(tmp_path / "store")).orderBy("doc_id").collect()
    tokenizer = Tokenizer.from_file(token_store.default_tokenizer())
    start = 0
    for text, row in zip(texts, rows, strict=True):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        assert row["token_ids"] == ids == token_store.read_document(spark, str(tmp_path / "store"), row["doc_id"])
        assert (row["start"], row["n_tokens"], row["ids_crc32"]) == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    token_store.write_store(docs(spark, "x").limit(0), str(tmp_path / "empty"))
    assert token_store.read_store(spark, str(tmp_path / "empty")).count() == 0


def test_personal_data_spans(spark):
    texts = [
        "é mail ann@example.com, b@c.d_e@f.gh. and 10.0.0.256 or 10.0.0.25", "card 4111 1111-1111 1111 not 4111111111111112",
        "call +1 (212) 555-0142 now", None, "", "1 " * 4000 + "a.b@" * 500, "+1 5",
    ]
    rows = personal_data.span_report(docs(spark, *texts)).orderBy("doc_id").collect()
    assert [tuple(r)[1:5] for r in rows] == [(3, 1, 0, 0), (0, 0, 1, 0), (0, 0, 0, 1), (0, 0, 0, 0), (0, 0, 0, 0), (250, 0, 0, 0), (0, 0, 0, 0)]
    assert rows[0]["spans"] == "email:7:22,email:24:29,email:29:36,ip:56:65"
    assert rows[2]["base_sha256"] == hashlib.sha256(b"phone:5:22").hexdigest()
    assert personal_data.span_report(docs(spark, "x").limit(0)).count() == 0


def test_secrets_and_account_numbers_are_judged_by_their_surroundings(spark):
    # All values are made up for the test.
    token, number = "9f8a7b6c5d4e3f2a1b0c9d8e7f6a5b4c", "4539578763621487"
    texts = [f'token = "{token}" ends', f"account {number} closed", f"é commit {token} merged", "order 1700000000 shipped"]
    rows = personal_data.span_report(docs(spark, *texts * 30)).orderBy("doc_id").collect()
    assert [r["spans"] for r in rows] == ["secret:9:41", "account:8:24", "", ""] * 30
    assert [r["n_spans"] for r in rows] == [1, 1, 0, 0] * 30
    assert {tuple(r)[1:6] for r in rows} == {(0, 0, 0, 0, hashlib.sha256(b"").hexdigest())}


def test_positions_of_many_matches(spark):
    texts = ["é a.b@c.de, " * 3000, "x" + " 10.0.0.1" * 257]
    rows = personal_data.span_report(docs(spark, *texts)).orderBy("doc_id").collect()
    assert rows[0]["spans"].split(",") == [f"email:{12 * n + 2}:{12 * n + 10}" for n in range(3000)]
    assert rows[1]["spans"].split(",") == [f"ip:{9 * n + 2}:{9 * n + 10}" for n in range(257)]


def test_agreeing_labelers_are_believed():
    real = personal_data.estimate_real({"1111": 50, "0000": 50, "-111": 5, "-000": 5}.items())
    assert real["-111"] > 0.9 > 0.1 > real["-000"]


def test_leaks_survive_two_substitutions(spark):
    words = PROSE.split()
    changed = " ".join(["new" if i in (4, 11) else w for i, w in enumerate(words)])
    benchmark = spark.createDataFrame([(7, PROSE), (8, None), (9, "short one")], "item_id long, text string")
    texts = ["intro. " + PROSE.title() + "!", "some text before " + changed, " ".join(words[:6]), None, "", "the of and " * 900]
    leaks = decontamination.find_leaks(docs(spark, *texts).withColumn("item_id", F.lit(1)), benchmark).orderBy("doc_id").collect()
    assert [(r["doc_id"], r["item_id"], r["doc_word"], r["n_words"], r["score"]) for r in leaks] == [(0, 7, 1, 21, 21), (1, 7, 3, 21, 17)]
    assert decontamination.drop_leaked(docs(spark, *texts), benchmark).count() == 4
    short = spark.createDataFrame([(n, " ".join(words[:n])) for n in (8, 9, 10)], "item_id long, text string")
    found = decontamination.find_leaks(docs(spark, f"so {PROSE}", " ".join(words[1:9])), short).collect()
    assert {(r["doc_id"], r["item_id"], r["n_words"]) for r in found} == {(0, 9, 9), (0, 10, 10)}
    assert decontamination.find_leaks(docs(spark, *texts), benchmark.limit(0)).count() == 0


def test_languages(spark):
    samples = {"en": PROSE * 3, "de": "der schnelle braune fuchs springt über den faulen hund und sieben grüne vögel sehen zu " * 3}
    texts = ["seven lazy birds jump over", "sieben faule vögel und der hund", None, "123 !?", "a seven " * 2000]
    rows = language.identify_languages(docs(spark, *texts).withColumn("Score", F.lit("x")), samples).orderBy("doc_id").collect()
    assert [r["lang_pred"] for r in rows] == ["en", "de", "und", "und", "en"]
    assert all(0 <= r["score"] <= 1 for r in rows)
    assert language.LanguageModel({}).predict(["x"])[0] == ["und"]


def test_large_scripts_are_told_apart():
    rng = np.random.default_rng(2)
    scripts = {"a": 0x4E00, "b": 0xAC00}
    words = {name: ["".join(map(chr, rng.integers(first, first + 3000, 3))) for _ in range(3000)] for name, first in scripts.items()}
    model = language.LanguageModel({name: " ".join(own) for name, own in words.items()} | {"en": PROSE})
    assert model.predict([" ".join(words["b"][:4]), " ".join(words["a"][:4]), "an old stone"])[0] == ["b", "a", "en"]


def test_phrases_are_longest_matches():
    text, sample = "abcabdxab", "abcab"
    model = language.LanguageModel({"x": sample})
    phrases, at = 0, 0
    while at < len(text):
        size = max([n for n in range(1, len(text) - at + 1) if text[at : at + n] in sample], default=1)
        at, phrases = at + size, phrases + 1
    assert model.bits_per_letter([text])[0][0][0] * len(text) / model.phrase_bits[0] == pytest.approx(phrases, abs=1)


def test_mixing_targets_and_copies(spark):
    rows = [(i, f"s{i % 4}" if i % 4 else None, "w " * (i % 7)) for i in range(4000)] + [(4000, "empty", None)]
    table = spark.createDataFrame(rows, "doc_id long, source string, text string").withColumn("size", F.lit("taken"))
    plan = mixing.mixing_plan(table).toPandas()
    by = plan.assign(taken=plan["size"] * plan["copies"]).groupby("source", dropna=False).agg(
        size=("size", "sum"), target=("target", "max"), taken=("taken", "sum")
    )
    assert by["target"].sum() == pytest.approx(1.5 * by["size"].sum())
    assert (by["target"] <= 2 * by["size"] + 1e-6).all() and plan["copies"].max() <= 2
    assert np.allclose(by["taken"], by["target"], rtol=0.1)
    assert mixing.mix_sources(table).count() == plan["copies"].sum()
    assert mixing.mix_sources(table.limit(0)).count() == 0


def test_small_sources_come_near_their_targets(spark):
    rows = [(i, f"s{i % 30:02}", "w " * (i % 97 + 1)) for i in range(1500)]
    plan = mixing.mixing_plan(spark.createDataFrame(rows, "doc_id long, source string, text string")).toPandas()
    by = plan.assign(taken=plan["size"] * plan["copies"]).groupby("source").agg(target=("target", "max"), taken=("taken", "sum"))
    assert np.allclose(by["taken"], by["target"], rtol=0.05)


def test_archives_round_trip(spark, tmp_path):
    html = ["<p>é</p>", "<p>é</p>", None, "a\r\n\r\nWARC/1.1\r\nb", "", "x" * 100_000]
    pages = spark.createDataFrame([(i, f"http://a.example/{i}\n", h) for i, h in enumerate(html)], "page_id long, url string, html string")
    warc.write_warc(pages, str(tmp_path / "warc"))
    rows = {r["record_id"]: r for r in warc.read_warc(spark, str(tmp_path / "warc")).collect()}
    for i, text in enumerate(html):
        row, body = rows[f"<urn:page:{i}>"], (text or "").encode()
        assert row["payload_digest"] == base64.b32encode(hashlib.sha1(body).digest()).decode()
        assert row["payload_bytes"] == len(body)
        assert row["record_type"] == ("revisit" if i in (0, 2) else "response")
        assert row["payload"] == (None if i in (0, 2) else body)
    revisits = warc.read_warc(spark, str(tmp_path / "warc")).where("record_type = 'revisit'")
    assert {r["refers_to"] for r in revisits.collect()} == {"<urn:page:1>", "<urn:page:4>"}
    assert "Filter" not in revisits._jdf.queryExecution().executedPlan().toString().split("BatchScan")[0]


def test_toxic_sentences_are_found_from_document_labels(spark):
    clean = [f"{PROSE} number {i}. All is well here." for i in range(60)]
    rude = [f"{PROSE} number {i}. You are a complete blockhead!" for i in range(30)]
    labels = spark.createDataFrame([(i, int(i >= 60)) for i in range(90)], "doc_id long, toxic int")
    model = toxicity.train(docs(spark, *clean, *rude), labels)
    tests = docs(spark, "Nice day. What a blockhead, really. Bye.", "Nice day.", None, "").withColumn("score", F.lit("x"))
    rows = toxicity.score_documents(tests, model).orderBy("doc_id").collect()
    assert [r["predicted"] for r in rows] == [1, 0, 0, 0]
    assert [(s["start"], s["end"]) for s in rows[0]["offending"]] == [(9, 34)]
    unlabelled = toxicity.train(docs(spark, "x"), labels.limit(0))
    assert toxicity.score_documents(tests, unlabelled).where("predicted = 1").count() == 0


def test_page_text_without_templates(spark):
    page = "<body><div><p>Site news &amp; links</p></div><div><p>Story {0} of  the\nday</p><p>More &eacute; on {0}</p></div><div class='cookie-notice'>ok?</div>"
    html = [page.format(i) for i in range(6)] + ["<nav>m</nav><article><h1>T</h1><p>a<br>b<p>c</article>", None, "plain"]
    pages = spark.createDataFrame([(i, "https://a.example/x", h) for i, h in enumerate(html)], "page_id long, url string, html string")
    texts = [r["text"] for r in page_text.extract_text(pages.withColumn("host", F.lit("taken"))).orderBy("page_id").collect()]
    assert texts == [f"Story {i} of the day\n\nMore é on {i}" for i in range(6)] + ["T\n\na b\n\nc", "", "plain"]


def test_articles_do_not_decide_what_a_page_says(spark):
    page = "<div><p>Story {0} of this town</p></div><article><p>Teaser {0}</p><p>Subscribers read on</p></article>"
    pages = spark.createDataFrame([(i, "https://a.example/x", page.format(i)) for i in range(6)], "page_id long, url string, html string")
    texts = [r["text"] for r in page_text.extract_text(pages).orderBy("page_id").collect()]
    assert texts == [f"Story {i} of this town\n\nTeaser {i}" for i in range(6)]


def test_repeated_sentences_stay_and_repeated_notices_go(spark):
    page = "<article><p>Story {0} of this very small and quiet town</p><p>As we all know.</p><p>More on {0}</p><p>Free to share under a licence.</p></article>"
    pages = spark.createDataFrame([(i, "https://a.example/x", page.format(i)) for i in range(6)], "page_id long, url string, html string")
    texts = [r["text"] for r in page_text.extract_text(pages).orderBy("page_id").collect()]
    assert texts == [f"Story {i} of this very small and quiet town\n\nAs we all know.\n\nMore on {i}" for i in range(6)]


def test_search_equals_scoring_every_document(spark, tmp_path):
    rng = np.random.default_rng(5)
    texts = [" ".join(f"w{n}" for n in rng.zipf(1.4, 40) % 50) for _ in range(400)] + [None, "", "w1 w1", "w1 w1"]
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "60")
    try:
        search.write_index(docs(spark, *texts), str(tmp_path / "index"))
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    queries = spark.createDataFrame([(0, ["w1"]), (1, ["w2", "w7", "w30"]), (2, ["nowhere"]), (3, ["w1"])], "query_id long, words array<string>")
    found = search.search(spark, str(tmp_path / "index"), queries, k=5).orderBy("query_id", "rank").collect()
    counts = [Counter((t or "").split()) for t in texts]
    mean = sum(c.total() for c in counts) / len(counts)
    for query in queries.collect():
        scores = []
        for doc, c in enumerate(counts):
            held = [w for w in query["words"] if w in c]
            df = {w: sum(w in other for other in counts) for w in held}
            idf = {w: np.log1p((len(texts) - df[w] + 0.5) / (df[w] + 0.5)) for w in held}
            if held:
                scores.append((-sum(search.term_scores(np.array([c[w]]), np.array([c.total()]), idf[w], mean)[0] for w in held), doc))
        assert [r["doc_id"] for r in found if r["query_id"] == query["query_id"]] == [doc for _, doc in sorted(scores)[:5]]


def test_similar_documents_share_any_of_the_words(spark, tmp_path):
    own, shared = [f"own{i}" for i in range(20)], [f"shared{i}" for i in range(20)]
    texts = [" ".join(own + shared), *[" ".join(shared[: 4 * i]) + " other" * (20 - 4 * i) for i in range(1, 6)], "nothing alike"]
    docs(spark, *texts).write.parquet(str(tmp_path / "documents.parquet"))
    found = queries.similar_documents(spark, str(tmp_path)).orderBy("rank").collect()
    assert [(r["query_id"], r["doc_id"]) for r in found] == [(0, 0), (0, 5), (0, 4), (0, 3), (0, 2), (0, 1)]


def test_pruned_search_of_long_queries_is_exact():
    rng = np.random.default_rng(7)
    held = rng.random((300, 1000)) < rng.uniform(0.002, 0.5, (300, 1)) ** 2
    held[:, 0] = held[0] = True
    postings = []
    for row in held:
        own = np.zeros(row.sum(), search.POSTING)
        own["doc"], own["tf"], own["length"] = np.flatnonzero(row), rng.integers(1, 9, row.sum()), 100
        postings.append(own.tobytes())
    shard = search.Shard(pd.DataFrame({"idf": np.log(1000 / held.sum(axis=1)) + 0.01, "postings": postings}), 100.0)
    for doc in range(0, 1000, 10):
        words = np.flatnonzero(held[:, doc])
        scores = shard.sums(words)
        best = np.lexsort((np.arange(1000), -scores))[:10]
        found, found_scores = search.block_max_wand(shard, words, 10)
        assert found.tolist() == best.tolist() and found_scores.tolist() == scores[best].tolist()
