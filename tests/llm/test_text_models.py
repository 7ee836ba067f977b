"""Quality counts, language and toxicity on made-up texts, and held-out accuracy on the tables."""

from __future__ import annotations

import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from parlor.llm import language, quality, toxicity
from parlor.llm.documents import read_documents
from parlor.llm.features import possibly_among
from parlor.llm.words import Texts

SCHEMA = "doc_id bigint, text string, lang string, score string, kept int, label string"
ODD = [None, "", " \n", "a", "é\n\né\né \né", "# | <b>\n" * 30, "x" * 40_000, "a b c a b c\r\na b c", "1 2 3", "one two\nthree\none two\n\n"]


def table(spark, texts):
    return spark.createDataFrame([(i, t, "en", "x", 1, "y") for i, t in enumerate(texts)], SCHEMA)


def plain_counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = Counter(line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line))
    seen = Counter(tuple(words[i : i + 3]) for i in range(len(words) - 2))
    repeated = {i + k for i in range(len(words) - 2) if seen[tuple(words[i : i + 3])] > 1 for k in range(3)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), sum(lines.values()) - len(lines), len(repeated)


def test_quality_counts(spark):
    rng = random.Random(2)
    texts = ODD + ["".join(rng.choice(["a", "b", "É ", " ", "\n", "#"]) for _ in range(rng.randrange(300))) for _ in range(200)]
    docs = table(spark, texts)
    trusted = spark.createDataFrame([("1", "plain words stand here")], "label string, text string")
    rows = quality.judge(docs, trusted).collect()
    assert len(rows) == len(texts)
    for r in rows:
        counts = plain_counts(texts[r.doc_id])
        assert tuple(r[c] for c in quality.COUNTS) == counts
        assert r.base_failed == (counts[0] < 50 or 100 * counts[4] > 50 * counts[0])
        assert r.kept == (not r.base_failed and r.likeness >= quality.THRESHOLD)


@pytest.mark.parametrize("operator", ["quality", "language", "toxicity"])
def test_nothing_known_and_no_rows(spark, operator):
    nothing = spark.createDataFrame([], "label string, text string")
    run = {"quality": quality.judge, "language": language.identify, "toxicity": toxicity.find_toxic}[operator]
    assert run(table(spark, ODD), nothing).count() == len(ODD)
    assert run(spark.createDataFrame([], SCHEMA), nothing).count() == 0


def test_all_trusted_documents_count(spark, scratch):
    rare = " ".join(f"λέξη{i % 7}" for i in range(400))
    text = F.when(F.col("doc_id") % 15_000 == 1, rare).otherwise(F.concat(F.lit("plain words stand here "), F.col("doc_id")))
    docs = spark.range(45_000).withColumnRenamed("id", "doc_id").withColumn("text", text)
    docs.select("*", F.lit("x").alias("lang"), F.lit("y").alias("source"), F.length("text").alias("n_chars")).write.parquet(f"{scratch}/documents.parquet")
    docs.select("doc_id", F.lit(1).alias("quality")).write.parquet(f"{scratch}/labels.parquet")
    found = quality.document_quality(spark, scratch)
    assert found.agg(F.max(F.abs("likeness"))).first()[0] < 1e-9  # trusted texts and all texts are the same


def test_base_rules_decide_when_nothing_is_trusted(spark):
    prose = table(spark, [*ODD, *(" ".join(f"word{i * k % 97}" for i in range(80)) for k in range(1, 30))])
    found = quality.judge(prose, spark.createDataFrame([], "label string, text string")).collect()
    assert max(abs(r.likeness) for r in found) < 1e-9 and {r.kept for r in found} == {True, False}
    assert all(r.kept != r.base_failed for r in found)


def test_likeness_matches_plain_version(spark):
    rng = random.Random(8)
    texts = [" ".join(rng.choices(["ab", "Abc", "é", "zz", "q"], k=rng.randrange(1, 60))) for _ in range(40)] + ["", None, "ab"]
    trusted = [t for t in texts[:20] if t]
    grams = lambda text: [(text or "").encode()[i : i + 3] for i in range(len((text or "").encode()) - 2)]
    raw, good = (Counter(g for t in own for g in grams(t)) for own in (texts, trusted))
    total, prior = sum(raw.values()), quality.PRIOR
    ratio = {g: np.log((good[g] + prior * n / total) / (sum(good.values()) + prior)) - np.log(n / total) for g, n in raw.items()}
    found = quality.judge(table(spark, texts), spark.createDataFrame([("1", t) for t in trusted], "label string, text string"))
    for r in found.collect():
        own = [ratio[g] for g in grams(texts[r.doc_id])]
        assert r.likeness == pytest.approx(sum(own) / max(len(own), 1), abs=1e-9)


def test_only_labelled_texts_are_moved(spark):
    docs = spark.range(20_000).selectExpr("id as doc_id", "cast(id as string) as text").union(spark.createDataFrame([(None, "x")], "doc_id bigint, text string"))
    ids = spark.range(0, 20_000, 7).selectExpr("id as doc_id")
    found = {r.doc_id for r in possibly_among(docs, ids, "doc_id").collect()}
    assert found >= set(range(0, 20_000, 7)) and len(found) < 2900


def test_junk_is_told_from_prose(spark, data_root):
    labels = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet")
    found = quality.document_quality(spark, f"{data_root}/sf0.1").where("not base_failed").join(labels, "doc_id").toPandas()
    assert (found.kept == (found.quality == 1)).mean() > 0.99


def test_codewords_are_far_apart():
    for n in (2, 3, 4, 7, 30):
        codes = language.codewords(n)
        assert min((codes[i] != codes[j]).sum() for i in range(n) for j in range(i)) >= 3


def test_scores_of_many_languages_match_plain_loss():
    rng = np.random.default_rng(3)
    model = language.Model({f"l{i:03d}": rng.integers(0, 9, 1 << language.BUCKET_BITS).astype(float) for i in range(100)})
    rows = ["some words here", "", "andere Wörter"] * 1300
    data = "".join(rows).encode()
    texts = Texts(0, np.frombuffer(data, np.uint8), np.cumsum([0, *(len(r.encode()) for r in rows)]))
    tracemalloc.start()
    found = model.scores(texts)
    assert tracemalloc.get_traced_memory()[1] < 100e6
    tracemalloc.stop()
    buckets = language.gram_buckets(language.LOWER[texts.data], language.GRAM, language.BUCKET_BITS)
    for row in range(3):
        own = slice(texts.offsets[row], max(texts.offsets[row], texts.offsets[row + 1] - 2))
        n = len(buckets[own])
        said = np.array([w[buckets[own]].sum() * min(n, language.EVIDENCE) / max(n, 1) for w in model.weights])
        loss = np.array([(np.log1p(np.exp(-said * code)) * model.trust).sum() for code in model.codes])
        likely = np.exp(loss.min() - loss)
        assert found[row] == pytest.approx(likely / likely.sum(), rel=1e-6, abs=1e-12)


def test_languages_of_held_out_documents(spark, data_root):
    tables = f"{data_root}/sf0.1"
    found = language.document_languages(spark, tables).join(read_documents(spark, tables).select("doc_id", "lang"), "doc_id").toPandas()
    held_out = found[found.held_out & found.lang.notna()]
    assert (held_out.lang == held_out.lang_pred).mean() > 0.99
    assert found.score.between(0, 1).all()


def test_rare_languages_are_learnt(spark, scratch, monkeypatch):
    monkeypatch.setattr(language, "SAMPLE", 20)
    rows = [(i, "λέξεις που στέκουν εδώ" if i % 250 == 7 else f"plain words stand here {i}", "el" if i % 250 == 7 else "en") for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    docs.select("*", F.lit("y").alias("source"), F.length("text").alias("n_chars")).write.parquet(f"{scratch}/documents.parquet")
    found = {r.doc_id: r.lang_pred for r in language.document_languages(spark, scratch).collect()}
    assert found == {i: lang for i, _, lang in rows}


def test_texts_without_letters_have_no_language(spark):
    known = spark.createDataFrame([("en", "the words"), ("de", "die Wörter")], "label string, text string")
    found = {r.doc_id: r.lang_pred for r in language.identify(table(spark, ODD), known).collect()}
    assert {i for i, name in found.items() if name == "und"} == {i for i, t in enumerate(ODD) if not re.search(r"[^\W\d_]", t or "")}


def test_segments_match_all_splits():
    rng = np.random.default_rng(1)
    for _ in range(200):
        scores = rng.integers(-4, 5, rng.integers(0, 14)).astype(float)

        def split(begin, end):  # the best segment (shortest, then first), then the same on either side
            best = max(((scores[i:j].sum(), i - j, -i) for i in range(begin, end) for j in range(i + 1, end + 1)), default=(0, 0, 0))
            if best[0] <= 0:
                return []
            i = -best[2]
            j = i - best[1]
            return [*split(begin, i), (i, j, best[0]), *split(j, end)]

        found = toxicity.best_segments(scores)
        assert sum(s for *_, s in found) == sum(s for *_, s in split(0, len(scores)))
        assert max((s for *_, s in found), default=0) == max((s for *_, s in split(0, len(scores))), default=0)
        scores = rng.normal(-0.2, 1, len(scores))  # without ties, the positions are fixed too
        assert [s[:2] for s in toxicity.best_segments(scores)] == [s[:2] for s in split(0, len(scores))]


def test_rare_toxic_documents_are_learnt(spark, scratch, monkeypatch):
    """Three in a thousand texts hold made-up insults; a sample over all labels alike would have next to none."""
    monkeypatch.setattr(toxicity, "SAMPLE", 300)
    rng = random.Random(5)
    plain, rude = [f"word{i}" for i in range(200)], [f"insult{i}" for i in range(4)]
    rows = []
    for i in range(12_000):
        words = rng.choices(plain, k=20)
        if i % 300 == 0:
            words[5:9] = rng.choices(rude, k=4)
        rows.append((i, " ".join(words), int(i % 300 == 0)))
    table = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int")
    docs = table.select("doc_id", "text", F.lit("en").alias("lang"), F.lit("y").alias("source"), F.length("text").alias("n_chars"))
    docs.write.parquet(f"{scratch}/documents.parquet")
    table.select("doc_id", "toxic").write.parquet(f"{scratch}/labels.parquet")
    known = toxicity.known_toxicity(spark, scratch).groupBy("label").agg(F.count(F.lit(1)).alias("n"), F.sum("weight").alias("total")).collect()
    counts = {r.label: r for r in known}
    assert counts["1"].n == counts["1"].total > 15 and counts["0"].n < 450
    assert counts["0"].total == pytest.approx(8000, rel=0.2)
    found = toxicity.document_toxicity(spark, scratch).where("predicted = 1").select("doc_id").collect()
    assert {r.doc_id for r in found} == set(range(0, 12_000, 300))


def test_toxic_documents_are_found(spark, data_root):
    tables = f"{data_root}/sf0.1"
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    found = toxicity.document_toxicity(spark, tables).where("held_out").join(labels, "doc_id").toPandas()
    toxic, other = found[found.toxic == 1], found[found.toxic == 0]
    assert toxic.predicted.mean() > 0.7 and other.predicted.mean() < 0.01  # some labels are wrong
    assert found.score.between(0, 1).all()
