"""Token encoding, page extraction, transcripts, quality models and source mixing."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from jsonloom.llm import html_extract, mixing, quality_classifier, quality_rules, sentencepiece_codec, statistics, transcripts


@pytest.fixture(scope="module")
def model() -> bytes:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        return f.read()


@pytest.mark.parametrize("chunk", [50, 100_000])
def test_ids_equal_the_library(spark, docs, texts, model, chunk):
    rows = [(i, t) for i, t in texts if t is None or len(t) < 9000] + [(900, "a" * 300), (901, "  x   " * 40 + "é😀\t")]
    df = spark.createDataFrame(rows, "doc_id long, text string").withColumn("ids", F.lit("clash"))
    plain = SentencePieceProcessor(model_proto=model)
    out = sentencepiece_codec.decode(sentencepiece_codec.encode(df, model, chunk=chunk), model).collect()
    assert len(out) == len(rows)
    want = dict(rows)
    for r in out:
        assert r.ids == plain.encode(want[r.doc_id] or "")
        assert r.decoded == (want[r.doc_id] or "")


def test_unigram_chunks_find_the_best_path(model):
    codec = sentencepiece_codec.Codec(model, unigram=True)
    codec.score = {p: -1.0 - len(p) % 3 for p in codec.score}
    codec.least = -20.0
    rng = random.Random(4)
    for _ in range(10):
        text = "▁" + "".join(rng.choice("theanr") for _ in range(60))
        best = codec.paths(text, 0, None, len(text))[len(text)][0]
        cuts = [0, 13, 14, 40, len(text)]
        found = codec.matrix(text, cuts[0], cuts[1])
        for a, b in zip(cuts[1:], cuts[2:]):
            found = sentencepiece_codec.combine(found, codec.matrix(text, a, b))
        assert found.max() == pytest.approx(best)


def test_extraction_on_held_out_layouts():
    field = html_extract.fit_field(html_extract.labelled_pages())
    hits = [(label == "main") == kept for page in html_extract.labelled_pages(100, seed=99)
            for blocks in [html_extract.Blocks(page).found]
            for (_, _, label), kept in zip(blocks, field.main(blocks))]
    assert np.mean(hits) > 0.97


def test_extraction_of_odd_pages(spark):
    page = ("<nav><a href='/'>Home</a></nav><article><h1>A &amp;\n B</h1><p>One <b>two<br>three.<p>Four\t&lt;5&gt;"
            "<script>var x = '</p>';</script></p></article><footer>&copy; us</footer>")
    df = spark.createDataFrame([(1, page, "x"), (2, None, "x"), (3, "", "x"), (4, "<p", "x")], "page_id long, html string, text string")
    got = {r.page_id: (r.text, r.n_chars) for r in html_extract.extract(df).collect()}
    text = "A & B\n\nOne two three.\n\nFour <5>"
    assert got[1] == (text, len(text))
    assert got[2] == got[3] == ("", 0) and 4 in got


@pytest.mark.parametrize("start", ["<head><title>T</title><body>", "<head><title>T</title>", "<head><meta charset='utf-8'></head><body>"])
def test_extraction_without_optional_tags_and_with_formulas(start):
    field = html_extract.fit_field(html_extract.labelled_pages())
    page = (f"<html>{start}<article><p>The sum <math><mi>a</mi><mo>+</mo><mn>1</mn></math> is small.</p>"
            "<p>See <object data='x.pdf'>the printed page</object> for more.</p></article></body></html>")
    assert html_extract.main_text(page, field) == "The sum a+1 is small.\n\nSee the printed page for more."


def test_roles_return_from_marked_and_unmarked_turns(spark):
    # Made-up chats: questions by users, longer answers by assistants.
    rng = random.Random(1)
    turns = [(c, t, "user" if t % 2 == 0 else "assistant", "Is this so?" if t % 2 == 0 else "Yes. " * rng.randint(20, 50))
             for c in range(50) for t in range(4)] + [(99, 0, None, "x"), (None, 0, "user", "x"), (99, 1, "user", None)]
    fitted = transcripts.fit_model(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    raw = [(1, "User: Is it?\nAssistant: It is.\nAnd more.\nUser: Why?"), (2, "### Human:\nHi\n\n[bot] Hello"),
           (3, None), (4, ""), (5, "Human: Is it so?\n" + "Yes. " * 40 + "\nQ: Why?")]
    out = {r.conv_id: [tuple(t) for t in r.turns] for r in transcripts.format_transcripts(
        spark.createDataFrame(raw, "conv_id long, text string"), fitted).collect()}
    assert out[1] == [("user", "Is it?"), ("assistant", "It is.\nAnd more."), ("user", "Why?")]
    assert out[2] == [("user", "Hi"), ("assistant", "Hello")]
    assert out[3] == out[4] == []
    assert [role for role, _ in out[5]] == ["user", "assistant", "user"]


@pytest.mark.parametrize("between", ["\n", "\n\n"])
def test_marked_turns_return_after_learning_from_many_chats(spark, between):
    # Made-up chats whose speakers write alike, so that only markers tell them apart.
    many = spark.range(100_000).selectExpr("id AS conv_id", "explode(sequence(0L, 3L)) AS turn").selectExpr(
        "conv_id", "turn", "IF(turn % 2 = 0, 'user', 'assistant') AS role", "'One line.\\nAnd one more.' AS text")
    fitted = transcripts.fit_model(many)
    for user, assistant in (("User: ", "Assistant: "), ("### Human:\n", "### Assistant:\n"), ("[user] ", "[bot] ")):
        said = [(role, f"Line {k}.\nMore of {k}.") for k in range(4) for role in ("user", "assistant")]
        raw = between.join((user if role == "user" else assistant) + text for role, text in said)
        assert [(t["role"], t["text"]) for t in fitted.turns(raw)] == said


def test_text_that_reads_like_a_marker_stays(spark):
    # Made-up chats: learning material, then an answer with lines that begin like markers.
    turns = [(c, t, "user" if t % 2 == 0 else "assistant", "One line.\nAnd one more.") for c in range(50) for t in range(4)]
    fitted = transcripts.fit_model(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    answer = "It is this one.\nModel: X200\nAnswer: 42\n## Instructions\nTurn it on."
    out = fitted.turns(f"User: Which one?\nAssistant: {answer}\nUser: Thanks")
    assert [(t["role"], t["text"]) for t in out] == [("user", "Which one?"), ("assistant", answer), ("user", "Thanks")]


def test_counts_of_texts(texts):
    for _, text in texts:
        words = (text or "").encode().split()
        windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        twice = {w for w in windows if windows.count(w) > 1} if len(words) < 2000 else None
        row = dict(zip(statistics.COUNTS, statistics.counts(text)))
        lines = [x for x in (text or "").split("\n") if x.encode().split()]
        assert row["n_words"] == len(words)
        assert row["word_chars"] == sum(len(w.decode()) for w in words)
        assert row["n_dup_lines"] == sum(x in lines[:i] for i, x in enumerate(lines))
        if twice is not None:
            assert row["n_repeat_words"] == len({i + k for i, w in enumerate(windows) if w in twice for k in range(3)})


def test_quality_models_on_held_out_labels(spark, data_root):
    docs, labels = (spark.read.parquet(f"{data_root}/sf0.01/{t}.parquet") for t in ("documents", "labels"))
    scored = quality_classifier.score_quality(docs, labels).where("held_out").join(labels, "doc_id")
    assert scored.selectExpr("avg(CAST(predicted = quality AS INT))").first()[0] > 0.9
    fit, rest = labels.where("doc_id % 2 = 0"), labels.where("doc_id % 2 = 1")
    judged = quality_rules.apply_rules(docs, fit).where("NOT base_failed").join(rest, "doc_id")
    assert judged.selectExpr("avg(CAST(CAST(kept AS INT) = quality AS INT))").first()[0] > 0.9


def test_constrained_features_never_raise_the_score():
    rng = np.random.default_rng(0)
    x = rng.random((800, 3))
    y = (np.sin(7 * x[:, 0]) + x[:, 1] + rng.normal(0, 0.3, 800) > 0.6).astype(float)
    trees = quality_rules.fit_trees(x, y, np.array([-1, 0, 0]))
    grid = np.repeat(rng.random((50, 3)), 40, axis=0)
    grid[:, 0] = np.tile(np.linspace(0, 1, 40), 50)
    assert (np.diff(trees.score(grid).reshape(50, 40), axis=1) <= 1e-12).all()


def test_quality_of_odd_rows(spark, docs, empty, texts):
    none = spark.createDataFrame([(None, 1), (5, None)], "doc_id long, quality int")
    assert quality_rules.apply_rules(docs, none).count() == len(texts)
    assert quality_rules.apply_rules(empty, none).count() == 0
    assert {r.score for r in quality_classifier.score_quality(docs, none).collect()} == {0.5}
    assert quality_classifier.score_quality(empty, none).count() == 0


def test_mix_meets_its_targets(spark):
    rng = random.Random(2)
    rows = [(i, "w " * rng.randint(0, 60), rng.choice(["a", "b", "c", "d", None])) for i in range(3000)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string")
    out = mixing.mix_sources(df).collect()
    again = {r.doc_id: r.taken for r in mixing.mix_sources(df.repartition(3)).collect()}
    assert {r.doc_id: r.taken for r in out} == again and len(again) == len(rows)
    source = {i: s for i, _, s in rows}
    for s in ("a", "b", "c", "d", None):
        own = [r for r in out if source[r.doc_id] == s]
        assert sum(r.size for r in own) == own[0].source_size
        assert abs(sum(r.taken for r in own) - own[0].target) <= 120
    assert all(r.taken in (0, r.size, 2 * r.size) for r in out)


def test_overlapping_sources_share_documents(spark):
    rows = [(i, "w " * 10, ["a"] if i % 3 == 0 else ["b"] if i % 3 == 1 else ["b", "a"]) for i in range(300)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source array<string>")
    assert mixing.mix_sources(df).selectExpr("sum(taken)").first()[0] == pytest.approx(6000, abs=40)
    sent = mixing.route([100, 100, 100], [[0], [1], [0, 1]], [180, 60], passes=2)
    assert sent.sum(axis=0) == pytest.approx([180, 60])
    assert sent.sum(axis=1).max() <= 100 + 1e-6  # nothing is repeated while other words are left


def _targets(sizes, weights, share=1.5, most=2):
    """Words wanted of each source, dealt again until none is above its limit."""
    out, free, rest = [0.0] * len(sizes), set(range(len(sizes))), share * sum(sizes)
    while free:
        unit = rest / sum(weights[i % len(weights)] for i in free)
        full = {i for i in free if unit * weights[i % len(weights)] > most * sizes[i]}
        for i in full or free:
            out[i] = most * sizes[i] if full else unit * weights[i % len(weights)]
        if not full:
            break
        rest -= sum(out[i] for i in full)
        free -= full
    return out


def test_many_sources_and_a_few_that_overlap(spark):
    """20,000 sources, most on their own; null and empty sources, sources without words, and no rows at all."""
    rng = random.Random(5)
    sizes = {f"s{i:05d}": rng.choice([0, 1, 5, 40]) for i in range(20_000)} | {None: 7, "": 3}
    rows = [(i, "w " * n, s) for i, (s, n) in enumerate(sizes.items())]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = {r.doc_id: r for r in mixing.mix_sources(df).collect()}
    order = sorted(rows, key=lambda r: (r[2] is None, r[2] or ""))
    want = _targets([sizes[r[2]] for r in order], (5, 2, 1))
    assert len(got) == len(rows)
    for (i, _, s), target in zip(order, want):
        assert got[i].target == pytest.approx(target) and got[i].source_size == sizes[s]
        assert abs(got[i].taken - target) <= sizes[s] / 2 + 1e-6  # one document, taken 0, 1 or 2 times
    assert mixing.mix_sources(df.limit(0)).count() == 0


ARTICLE = "<h1>Title of it</h1><p>First words of the article are here.</p>{}<p>More words follow here in the text.</p>"


@pytest.mark.parametrize("page", [
    "<div><div>" + ARTICLE.format("") + "</div></div><footer>Copyright</footer>",
    "<nav><ul><li><a href='/'>Home</a></li></ul></nav><div>" + ARTICLE.format("") + "</div>",
    "<article>" + ARTICLE.format("<form>Subscribe now<input><button>Go</button></form>") + "</article>",
    "<main>" + ARTICLE.format("") + "<section id='comments'><article class='comment'><p>I like this very much.</p></article></section></main>",
])
def test_extraction_of_plain_and_nested_layouts(spark, page):
    """Made-up pages: an article in plain parts, a form inside it, comments marked up as articles."""
    pages = spark.createDataFrame([(1, "u", f"<html><body>{page}</body></html>")], "page_id long, url string, html string")
    assert html_extract.extract(pages).first()["text"] == \
        "Title of it\n\nFirst words of the article are here.\n\nMore words follow here in the text."
