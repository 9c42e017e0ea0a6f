"""Trained operators on held-out rows; extraction and packing by example and round trip."""

import os
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from reelpulse.llm import main_text, packing, personal_data, quality, toxicity

VOCABULARY = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k")


def ranked_right(rows):
    """Share of (label 1, label 0) pairs with the higher score on label 1; ties count half."""
    ones, zeros = ([r.score for r in rows if r.label == k] for k in (1, 0))
    return np.mean([(a > b) + 0.5 * (a == b) for a in ones for b in zeros])


@pytest.mark.parametrize("model, label, least", [(quality, "quality", 0.97), (toxicity, "toxic", 0.85)])
def test_held_out_ranking(spark, data_root, model, label, least):
    docs = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet")
    labels = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet")
    held = F.xxhash64("doc_id") % 4 == 0
    scored = model.score(docs, model.train(docs, labels.where(~held)))
    rows = scored.join(labels.where(held), "doc_id").select("score", F.col(label).alias("label")).collect()
    assert all(0 <= r.score <= 1 for r in rows) and ranked_right(rows) >= least
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "x" * 300_000)], "doc_id long, text string")
    assert model.score(odd, model.train(docs.limit(0), labels)).where("score between 0 and 1").count() == 3


def test_patterns_and_field():
    # Addresses and numbers made up for the test.
    texts = [f"write to user{i}@mail.example.com or call +1 (555) 010-{1000 + i} today" for i in range(60)]
    model = personal_data.train(texts, [personal_data.by_pattern(t) for t in texts])
    assert personal_data.by_pattern("a@b c@d.e@f.g 999.1.1.1 10.0.0.1, 4111-1111 1111 1111") == [
        (0, 4, 9), (1, 24, 32), (2, 34, 53)]
    import pyarrow as pa
    found = personal_data._spans(pa.array(["é call +1 (555) 010-2000 now", None, ""]), model)
    assert [(s["kind"], s["start"], s["end"]) for s in found[0] if s["by_pattern"]] == [("phone", 7, 24)]
    assert found[1:] == [[], []]


def test_main_text():
    page = ("<body><header><h1>Site</h1></header><nav>menu</nav><div class='ad'>buy</div><article><h1>T &amp; U</h1>"
            "<p><b>One<br>two<p>th<i>re</i>e  four</article><div class='comments'><p>no</div><footer>x</footer></body>")
    assert main_text.main_text(page) == "T & U One two three four"
    story = "<p>" + "A long story. " * 9 + "</p>"
    clutter = "<div class='sidebar'>buy this</div><div id='comments'><p>" + "No, never. " * 20 + "</p></div>"
    for wrapper in ("div class='content has-sidebar'", "div id='main' class='no-comments'", "form action='/'"):
        for inner in (story, f"<article>{story}</article>"):
            page = f"<body><{wrapper}>{inner}</{wrapper.split()[0]}>{clutter}</body>"
            assert main_text.main_text(page) == ("A long story. " * 9).strip(), page
    assert main_text.main_text(None) == main_text.main_text("") == ""


def test_packing_round_trip(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/odd/documents.parquet")
    tokenizer = Tokenizer.from_file(f"{VOCABULARY}.json")
    docs = docs.withColumn("text", F.when(F.col("doc_id") % 50 == 0, F.concat("text", F.lit("<|endoftext|> the end")))
                           .otherwise(F.col("text")))
    added = packing.added_tokens(f"{VOCABULARY}.json")
    pieces = packing.pack(packing.tokenized(docs, f"{VOCABULARY}.tiktoken", added=added)).collect()
    ids = {r.doc_id: tokenizer.encode(r.text or "", add_special_tokens=False).ids + [0] for r in docs.collect()}
    ends, covered = {}, dict.fromkeys(ids, 0)
    for r in sorted(pieces, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
        part = np.array(ids[r.doc_id][r.start:r.start + r.length], dtype="<u4")
        assert zlib.crc32(part.tobytes()) == r.ids_crc32
        covered[r.doc_id] += r.length
    assert max(ends.values()) <= 2048 and covered == {k: len(v) for k, v in ids.items()}
    assert len(ends) <= -(-sum(covered.values()) // 2048) * 1.01 + 1


def test_words_encoded_one_by_one_equal_the_whole_text():
    with open(f"{VOCABULARY}.tiktoken", "rb") as file:
        tokens = packing.WordTokens(file.read())
    for text in ("a  b", "a \n b", "a\n \nb", " a", "a ", "", "\n\n x", "don't 12 x1", "日本 語  a\t b", "a\x1c b", "<|endoftext|> x",
                 "a b\n", "a b\n c", "a b\r\n", "a \n"):
        assert tokens.of(text) == tokens.encode(text), re.escape(text)


def test_personal_data_in_hard_texts():
    import pyarrow as pa
    # Addresses and numbers made up for the test.
    assert personal_data.by_pattern("0" * 5000 + ".1.1.1 and " + "9" * 5000 + ".1.1.1") == [(1, 0, 5006)]
    assert personal_data.by_pattern("7" * 1_000_000) == []
    model = personal_data.train(*zip(*map(personal_data.marked, personal_data.LABELLED)))
    held_out = ["You get him at [phone:(089) 555-0121] or later.", "Number: [phone:555-0160]", "dial [phone:(0221) 555-0108]",
                "he gave [card:4222.2222.2222.2220] as his card", "mail [email:eve@gateway] now", "In 2011 about 300 of 512 left.",
                "pay 1,250.75 by 2024-05-11", "rows 5-8 (of 20)", "release 3.11.2 is out"]
    wanted, found = set(), set()
    for i, line in enumerate(held_out):
        text, spans = personal_data.marked(line)
        assert personal_data.by_pattern(text) == []
        wanted |= {(i, personal_data.KINDS[kind], a) for kind, a, _ in spans}
        found |= {(i, s["kind"], s["start"]) for s in personal_data._spans(pa.array([text]), model)[0]}
    assert len(wanted & found) >= 0.8 * len(wanted) and len(wanted & found) >= 0.8 * len(found), (wanted, found)


def test_main_text_of_careless_pages():
    story = "A long story. " * 9
    for page in (f"<head><title>T</title><meta charset=utf-8><body><article>{story}</article>",
                 f"<head><link rel=x><div><p>{story}</div>",
                 f"<body><div><nav>menu</div><article><p>{story}</article>",
                 f"<body><article><p data-x=it's title='>'>{story}</article><!-- it's over -->",
                 f'<body><article><p title="a > b" hidden\'>{story}</article>',
                 f"<body><article><!-- <p> -->{story}</article><a href="):
        assert main_text.main_text(page) == story.strip(), page
    for tag in ("<a ", "<div>", "<div class=ad>", "<!x ", "</p>", "<li>", "<p x='", "<ul><li><b>"):  # a megabyte of each
        assert isinstance(main_text.main_text(tag * (1_000_000 // len(tag))), str)


def test_added_tokens_keep_their_ids():
    text = "one<|endoftext|>two <|endoftext|> three\n<|endoftext|>"
    with open(f"{VOCABULARY}.tiktoken", "rb") as file:
        tokens = packing.WordTokens(file.read(), packing.added_tokens(f"{VOCABULARY}.json"))
    want = Tokenizer.from_file(f"{VOCABULARY}.json").encode(text, add_special_tokens=False).ids
    assert np.frombuffer(tokens.of(text), "<u4").tolist() == want and 50256 in want


def test_neighbouring_texts_change_no_verdict(spark):
    from reelpulse.llm import line_rules
    texts = ["Ten words of plain text stand here, and now please read ", "more of the same, ten words of plain text stand here."]
    both = spark.createDataFrame([(t,) for t in texts], "text string").coalesce(1)
    assert [r.cleaned.n_removed_lines for r in line_rules.clean_lines(both).collect()] == [0, 0]
