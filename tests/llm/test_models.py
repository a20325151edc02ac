"""Toxicity, secrets, pages, embeddings and the pipeline on small made-up input."""

from __future__ import annotations

import base64
import hashlib
import json
import random
import re

import numpy as np

import corpus_pipeline
import pytest

from ledgerlens.llm import embeddings, pages, secrets, toxicity

from . import corpus


def test_toxicity_knows_unseen_misspellings(spark):
    pick = random.Random(4)
    plain = ["river", "table", "green", "walk", "paper", "music", "stone", "bread"]
    rude = ["horridfool", "horridfools", "thehorridfool"]
    data, labels = [], []
    for i in range(300):
        text = [pick.choice(plain) for _ in range(30)] + ([pick.choice(rude)] if i % 3 == 0 else [])
        data.append((i, " ".join(text), "en", "a", 0, ""))
        labels.append((i, 1, int(i % 3 == 0)))
    model = toxicity.fit(corpus.frame(spark, data), spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))
    bias = model.bias[1] - model.bias[0]
    scores = toxicity.score_texts(["green river horridfoool table", "green river table", None], model.bucket_scores(), bias)
    assert scores[0] > 0.5 > scores[1]
    scored = toxicity.score_documents(corpus.frame(spark), model)
    assert scored.where("score between 0 and 1").count() == len(corpus.rows())


def _bucket(gram: str) -> int:
    mixed = len(gram)
    for letter in gram:
        mixed = (mixed ^ ord(letter)) * 0x01000193 % 2**32
        mixed ^= mixed >> 15
    return mixed % toxicity.BUCKETS


def test_scores_are_means_over_words_of_means_over_grams(monkeypatch):
    monkeypatch.setattr(toxicity, "CHUNK_CHARACTERS", 2000)
    texts = [row[1] for row in corpus.rows()] + ["Ünder_score's  A-b 12", "x", "!?", "\U0001f600 ok"]
    bucket_scores = np.random.default_rng(3).normal(0, 4, toxicity.BUCKETS)
    expected = []
    for text in texts:
        words = []
        for word in re.findall(r"[^\W_]+", (text or "").lower()):
            edged = f" {word} "
            grams = [edged[i : i + size] for size in toxicity.GRAM_SIZES for i in range(len(edged) - size + 1)]
            words.append(np.mean([bucket_scores[_bucket(gram)] for gram in grams]))
        expected.append(1 / (1 + np.exp(-0.5 - (np.mean(words) if words else 0))))
    assert toxicity.score_texts(texts, bucket_scores, 0.5) == pytest.approx(np.array(expected))


def test_without_labels_nothing_is_toxic(spark):
    model = toxicity.fit(corpus.frame(spark), spark.createDataFrame([], "doc_id long, quality int, toxic int"))
    assert toxicity.score_documents(corpus.frame(spark), model).where("predicted = 1").count() == 0


def _der(tag: int, content: bytes) -> bytes:
    size = len(content)
    return bytes([tag, size]) + content if size < 128 else bytes([tag, 0x82]) + size.to_bytes(2, "big") + content


def test_secrets(spark):
    # All credentials here are made up for the test.
    key = base64.b64encode(_der(0x30, _der(2, b"\0") + _der(2, b"\1" * 130) + _der(2, b"\3"))).decode()
    token = ".".join(base64.urlsafe_b64encode(x).decode().rstrip("=") for x in (b'{"alg":"HS256"}', b'{"sub":"1"}', b"x" * 9))
    cases = {
        f"é {key}": [("private_key", 2, 2 + len(key))],
        token: [("signed_token", 0, len(token))],
        'Token = "abcdef"': [("assign", 0, 15)],
        "secret: token = abcdefgh": [],
        "key AKIA" + "A" * 16: [("access", 4, 24)],
        "ab" * 12: [("hex", 0, 24)],
        "B" * 90: [],
        "": [],
    }
    assert {text: secrets.secret_spans(text) for text in cases} == cases
    data = [(i, text, "en", "a", 0, "") for i, text in enumerate([*cases, None])]
    cleaned = [row.text for row in secrets.redact(corpus.frame(spark, data)).orderBy("doc_id").collect()]
    assert cleaned[0] == "é [private_key]" and cleaned[-2:] == ["", None]


def test_secret_report_against_plain_search(spark):
    # Texts of made-up fragments, none of them a real credential.
    pick = random.Random(3)
    fragments = ["password", "API_key", "apikey", "Secret", "token", '"', "'", " ", "=", ": ", "\n", "é", "abc", "AKIA", "Z" * 16, "0f" * 6, "/x+y", "-"]
    texts = {i: "".join(pick.choice(fragments) for _ in range(pick.randint(0, 60))) for i in range(400)} | {400: None}
    name, value = "(?:password|passwd|secret|token|api_?key)", "[A-Za-z0-9+/_.=-]+"
    kinds = {
        "assign": (re.compile(f"{name}[\"']?\x20*[:=]\x20*[\"']?({value})", re.I | re.A), 6),
        "access": (re.compile("(AKIA[A-Z0-9]+)"), 20),
        "hex": (re.compile("([0-9a-f]+)"), 24),
    }
    expected = {}
    for i, text in texts.items():
        found = []
        for order, (kind, (pattern, least)) in enumerate(kinds.items()):
            found += [(m.start(), order, m.end(), kind) for m in pattern.finditer(text or "") if len(m[1]) >= least]
        listed = ",".join(f"{kind}:{start}:{end}" for start, _, end, kind in sorted(found))
        counts = [sum(f[3] == kind for f in found) for kind in kinds]
        expected[i] = (*counts, hashlib.sha256(listed.encode()).hexdigest())
    assert all(sum(row[k] for row in expected.values()) > 5 for k in range(3))
    docs = corpus.frame(spark, [(i, text, "en", "a", 0, "") for i, text in texts.items()])
    assert {row.doc_id: tuple(row[1:5]) for row in secrets.secret_report(docs).collect()} == expected


def test_keys_between_other_lines():
    # The key and the token are made up for the test.
    key = base64.b64encode(_der(0x30, _der(2, b"\0") + _der(2, b"\1" * 127) + _der(2, b"\3" * 3))).decode()
    assert not key.endswith("=")
    framed = "\n".join(["-----BEGIN PRIVATE KEY-----", key[:64], key[64:], "-----END PRIVATE KEY-----"])
    token = base64.urlsafe_b64encode(b'{\n "alg": "HS256"}').decode().rstrip("=") + ".abc.def"
    assert secrets.redacted(f"my key\n{key}\nwas lost") == "my key\n[private_key]\nwas lost"
    assert secrets.redacted(f"my key\n{key[:64]}\n{key[64:]}\nwas lost") == "my key\n[private_key]\nwas lost"
    assert secrets.redacted(json.dumps(framed)) == json.dumps(framed).replace(json.dumps(framed[28:-26])[1:-1], "[private_key]")
    assert secrets.redacted(f"use {token}") == "use [signed_token]"


def test_names_of_wrappers_and_headings_are_no_chrome():
    body = "Some text of the article. " * 9
    side = "<div class=sidebar>Beside it</div>"
    for page in (
        f"<div class='layout with-sidebar'><p>{body}</p>{side}</div>",
        f"<article class='post comments-open'><p>{body}</p>{side}</article>",
    ):
        assert pages.article_text(page, pages.container_path(page)) == body.strip()
    page = f"<div><h2 id=related-work>Related work</h2><p>{body}</p></div>"
    assert pages.article_text(page, pages.container_path(page)) == f"Related work {body.strip()}"


def test_articles(spark):
    page = (
        "<html><head><title>t</title></head><body><header>Top</header><div class='cookie-notice'>No</div>"
        "<div class=post-{0}><h1>T{0}</h1><p>Some <b>bo</b>ld text &amp; more<p>of\n it<script>'</p>'</script></div>"
        "<div id=comments><p>me too</p></div><footer>End</footer>"
    )
    rows = [(i, "http://a.example/x", page.format(i), "c") for i in range(3)] + [(3, None, None, "c"), (4, "x", "", "c")]
    got = pages.extract_articles(spark.createDataFrame(rows, "page_id long, url string, html string, host string"))
    expected = {i: f"T{i} Some bold text & more of it" for i in range(3)} | {3: "", 4: ""}
    assert {row.page_id: row.text for row in got.collect()} == expected


def test_embeddings(spark):
    random_ = np.random.default_rng(2)
    centres = random_.normal(size=(40, 16))
    vectors = np.repeat(centres, 5, 0) + random_.normal(size=(200, 16)) * 0.25
    rows = [(i, v.tolist(), i % 2) for i, v in enumerate(vectors)]
    rows += [(200, rows[0][1], 0), (201, None, 0), (202, [0.0] * 16, 0), (203, [float("nan")] * 16, 0), (204, rows[0][1], None)]
    got = embeddings.link_embeddings(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int"))
    got = {row.vec_id: row.n_links for row in got.collect()}
    unit = np.array([r[1] for r in rows[:201]], np.float32).astype(float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    label = np.array([r[2] for r in rows[:201]])
    exact = ((unit @ unit.T >= 0.93) & (label[:, None] == label[None])).sum(1) - 1
    found = np.array([got[i] for i in range(201)])
    assert (found <= exact).all() and found.sum() >= 0.9 * exact.sum() > 0
    assert [got[i] for i in range(201, 205)] == [0] * 4


def test_vectors_delivered_again_count_once(spark):
    rows = [(1, [1.0, 0.0], 1)] * 3 + [(2, [1.0, 0.01], 1), (None, [1.0, 0.0], 1)]
    got = embeddings.link_embeddings(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int"))
    assert sorted(map(tuple, got.where("vec_id is not null").collect())) == [(1, 1, 1, True), (2, 1, 1, False)]
    assert [tuple(row) for row in got.where("vec_id is null").collect()] == [(None, 0, None, True)]


def test_pipeline_stages_keep_the_columns(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, f"{data_root}/sf0.001")
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    assert corpus_pipeline.STAGES[-1][1](spark, docs, "").where("sequence_id is not null").count() > 0


ARTICLE = "Prices rose again last year, as the bureau said in its report on trade. " * 5


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (f"<main><p>{ARTICLE}</p></main><div class=content>Posted in May</div>", ARTICLE.strip()),
        (f"<main><div class=article-header><h1>Trade</h1></div><p>{ARTICLE}</p></main>", f"Trade {ARTICLE.strip()}"),
        (f"<main><p>{ARTICLE}It fell to <span class=share-price>12</span> rand.</p></main>", f"{ARTICLE}It fell to 12 rand."),
        (f"<main><p>{ARTICLE}So <math><mi>x</mi><mo>=</mo><mn>2</mn></math>.</p></main>", f"{ARTICLE}So x=2."),
        (f"<div><div class=content>Short news.</div><div>{ARTICLE}</div><div>{ARTICLE}</div></div>", "Short news."),
    ],
)
def test_article_where_most_pages_of_the_host_use_another_container(page, text):
    outer = ("<div>", "</div>") if page.startswith("<div>") else ("", "")
    path = pages.container_path(f"<div class=content>{ARTICLE}</div>".join(outer))
    assert pages.article_text(page, path) == text


def test_redaction_leaves_null_texts_as_they_are(spark):
    rows = [(1, None, "en", "a", 0, ""), (2, None, None, None, None, ""), (3, "ab", "en", "a", 9, "")]
    assert [tuple(row) for row in secrets.redact(corpus.frame(spark, rows)).orderBy("doc_id").collect()] == [*rows[:2], (3, "ab", "en", "a", 2, "")]
