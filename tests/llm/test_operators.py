"""Text operators against brute force, on small made-up rows with odd ones among them."""

import os
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.models import WordLevel
from tokenizers.pre_tokenizers import WhitespaceSplit

from storelens.llm import curriculum, exact_dedup, paragraph_sketch, repeated_text, simhash, token_files, tool_calls, toxicity, unigram, url_filter
from storelens.llm.components import connected_components

LONG = "The quick brown fox jumps over the lazy dog. " * 400
# Made-up documents: copies, NULLs, empty, blank, very long; "file" clashes with a column of the operators.
DOCS = [
    (1, "a  b\tc", "x", 0), (2, "a b c", "x", 0), (3, None, None, 0), (4, "", "y", 0), (5, LONG, "y", 0), (6, LONG + "end", "z", 0),
    (7, "a b c", "z", 0), (7, "a b c", "z", 0), (None, "a b c", "z", 0), (9, " \n ", "x", 0), (10, "Größe 梦🙂 \N{LOWER ONE EIGHTH BLOCK}x", "x", 0),
]
SCHEMA = "doc_id bigint, text string, source string, file int"


def docs(spark, rows=DOCS):
    return spark.createDataFrame(rows, SCHEMA)


def test_exact_copies(spark):
    rows = exact_dedup.find_copies(docs(spark)).collect()
    assert len(rows) == len(DOCS)
    groups = {r.id: (r.keep_id, r.copies) for r in rows}
    assert groups[2] == groups[7] == groups[None] == (1, 5) and groups[3] == groups[4] == (3, 2)
    assert sum(r.kept for r in rows) == 6
    assert exact_dedup.drop_copies(docs(spark)).columns == docs(spark).columns
    assert exact_dedup.find_copies(docs(spark, [])).count() == 0


def test_clashing_digests_are_told_apart_by_their_bytes(spark):
    rows = exact_dedup.find_copies(docs(spark), digest=lambda text: F.length(text).cast("string")).collect()
    assert sum(r.kept for r in rows) == 6


def test_simhash_links_match_brute_force(spark):
    rng = np.random.default_rng(3)
    base = rng.integers(0, 2**63, 40, dtype=np.uint64)
    near = [int(b) ^ sum(1 << int(k) for k in rng.choice(64, n, replace=False)) for b in base for n in (0, 1, 2, 3, 4, 5)]
    prints = sorted({p - 2**64 if p >= 2**63 else p for p in near})
    frame = spark.createDataFrame(list(enumerate(prints)), "node bigint, fingerprint bigint")
    for distance in (2, 3):
        got = dict(connected_components(simhash.links_within(frame, distance)).collect())
        near_to = [[j for j, b in enumerate(prints) if ((a ^ b) & (2**64 - 1)).bit_count() <= distance] for a in prints]
        root, before = list(range(len(prints))), None
        while root != before:
            before, root = root, [min(root[j] for j in own) for own in near_to]
        assert [got.get(i, i) for i in range(len(prints))] == root
    assert len({r.component for r in simhash.near_groups(docs(spark)).where("fingerprint = 0").collect()}) == 1


def test_repeated_passages(spark):
    seen, want = set(), {}
    for id, text in sorted((r[0], r[1] or "") for r in DOCS if r[0] is not None):
        data = text.encode()
        gone = {k + i for k in range(len(data) - 49) if data[k : k + 50] in seen for i in range(50)}
        want[id] = bytes(b for i, b in enumerate(data) if i not in gone)
        seen |= {data[k : k + 50] for k in range(len(data) - 49)}
    got = repeated_text.without_repeats(docs(spark)).where("id is not null").collect()
    assert {r.id: bytes(r.kept) for r in got} == want
    spans = repeated_text.repeated_spans(docs(spark), group_bytes=500).collect()  # most groups are split
    gone = {id: {i for r in spans if r.id == id for i in range(r.start, r.end)} for id in want}
    texts = {r[0]: (r[1] or "").encode() for r in DOCS}
    assert {id: bytes(b for i, b in enumerate(texts[id]) if i not in gone[id]) for id in want} == want


def test_repeats_around_a_passage_that_very_many_documents_share(spark):
    # Two documents each have the same text around the passage: over 8 MB of different strings with one smallest hash.
    around = lambda side: F.sha2(F.concat(F.lit(side), F.floor(F.col("doc_id") / 2)), 256)
    passage = F.lit("All of these documents have this one sentence in their middle.")
    rows = spark.range(200_000).withColumnRenamed("id", "doc_id").select("doc_id", F.concat(around("left"), passage, around("right")).alias("text"))
    wrong = F.when(F.col("id") % 2 == 1, F.col("n_removed") < F.col("n_bytes")).when(F.col("id") > 0, F.col("n_removed") < 62).otherwise(F.col("n_removed") > 0)
    assert repeated_text.without_repeats(rows).where(wrong).count() == 0


def test_common_phrases_and_mere_copies_are_not_sorted(monkeypatch):
    rng = np.random.default_rng(5)
    # Made-up text: both documents have the same 16-byte phrase again and again, each time with other bytes after it.
    one, two = (b"".join(b"matter of fact, " + rng.bytes(12) for _ in range(200)) for _ in range(2))
    hashes = [repeated_text._groups(np.frombuffer(x, np.uint8), np.array([len(x)]))[0] for x in (one, two)]
    assert len(hashes[0]) > 100 and not np.intersect1d(*hashes).size

    monkeypatch.setattr(repeated_text, "suffix_order", None)
    rows = pa.table({"hash": [5, 5, 7], "id": [2, 1, 3], "start": pa.array([4, 0, 0], pa.int32()), "text": [one[:60], one[:60], two[:70]]})
    rows = rows.set_column(3, "text", rows["text"].cast(pa.binary()))
    assert pa.Table.from_batches(repeated_text._compared(rows)).to_pylist() == [{"id": 2, "start": 4, "end": 64}]


def test_mix_meets_targets(spark):
    rows = curriculum.mix(docs(spark), most=3).collect()
    assert len(rows) == len(DOCS)
    for source in {r.source for r in rows}:
        own = [r for r in rows if r.source == source]
        assert abs(sum(r.taken for r in own) - own[0].target) <= 1
    assert all(r.taken <= 3 * r.size and len(r.positions) <= 3 for r in rows)
    assert curriculum.fill_targets([100, 10, 10], [1, 1, 1], 3) == [60.0, 30.0, 30.0]


def test_token_files_round_trip(spark, scratch):
    tokenizer = Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text(encoding="utf-8")
    token_files.write_token_files(docs(spark), scratch + "/files", tokenizer, end=2)
    encoder = token_files.Tokenizer.from_str(tokenizer)
    got = sorted((r.doc or -1, r.ids) for r in token_files.read_documents(spark, scratch + "/files").collect())
    assert got == sorted((r[0] or -1, encoder.encode(r[1] or "", add_special_tokens=False).ids + [2]) for r in DOCS)


def test_token_files_of_a_large_vocabulary(spark, scratch):
    """More ids than 16 bits can tell apart, against the tokenizers library."""
    words = [f"w{k}" for k in range(70_000)]
    tokenizer = Tokenizer(WordLevel({word: k for k, word in enumerate(words)}, unk_token="w0"))
    tokenizer.pre_tokenizer = WhitespaceSplit()
    texts = [" ".join(words[k::7]) for k in range(7)] + ["", "w69999 w3"]
    token_files.write_token_files(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string"), scratch + "/files", tokenizer.to_str(), end=2)
    want, start = [], 0
    for k, text in enumerate(texts):
        ids = np.array([*tokenizer.encode(text).ids, 2], "<u4")
        want.append((k, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    got = token_files.read_documents(spark, scratch + "/files", with_ids=False)
    assert sorted(tuple(r) for r in got.select("doc", "start", "n_tokens", "ids_crc32").collect()) == want


def test_huffman_code_is_limited_and_complete():
    counts = np.array([2**min(k, 40) for k in range(50)])
    lengths = token_files.code_lengths(counts)
    assert lengths.max() <= 16 and sum(2.0 ** -lengths) == 1


def test_unigram_finds_the_best_pieces():
    pieces = unigram.Pieces([b" a", b"b", b" ab", b"c", b"bc"], np.arange(5), np.log([0.3, 0.2, 0.05, 0.2, 0.25]), np.arange(5, 261))
    model = unigram.Unigram(pieces)
    for text in ("abc", "", "  ab\n", "é abc\N{LOWER ONE EIGHTH BLOCK}"):
        ((ids, _),) = model.encode(pa.array([text]))
        assert model.decode(ids).decode() == text
    ((ids, _),) = model.encode(pa.array(["abc"]))
    assert ids.tolist() == [0, 4]


def test_sketches_recover_differing_paragraphs(spark):
    old, new = "\n".join(f"line {i}" for i in range(300)), "\n".join(f"line {i}" for i in range(150, 400))
    frame = spark.createDataFrame([(old, new), (old, old), (None, "")], "old string, new string")
    rows = frame.select(paragraph_sketch.difference(*(paragraph_sketch.paragraphs(F.col(c)) for c in ("old", "new"))).alias("d")).select("d.*").collect()
    assert [(len(r.removed), len(r.added), r.likeness) for r in rows] == [(150, 100, 150 / 400), (0, 0, 1.0), (0, 0, 1.0)]


def test_texts_without_sentence_ends_are_compared_in_part(spark):
    # Made-up texts on one line: words without punctuation, and Chinese characters.
    rng = np.random.default_rng(5)
    words = lambda n: " ".join("".join(chr(97 + k) for k in rng.integers(0, 26, 6)) for _ in range(n))
    signs = lambda n: "".join(chr(0x4E00 + k) for k in rng.integers(0, 5000, n))
    kept = [(make(n), make(n), make(n)) for make in (words, signs) for n in (40, 2000)]
    frame = spark.createDataFrame([(a + b, a + c) for a, b, c in kept] + [(a + b, c + b) for a, b, c in kept], "old string, new string")
    rows = frame.select(paragraph_sketch.difference(*(paragraph_sketch.paragraphs(F.col(c)) for c in ("old", "new")))["likeness"].alias("likeness")).collect()
    assert all(0.15 < r.likeness < 0.45 for r in rows)


def test_paragraphs_are_lines_and_sentences(spark):
    texts = ["One.  Two!\tThree \n\n four? five.six", "", None, " One. \n ", "\n", "One."]
    got = [r.d for r in spark.createDataFrame([(t,) for t in texts], "text string").coalesce(1).select(paragraph_sketch.paragraphs(F.col("text")).alias("d")).collect()]
    assert [len(d) for d in got] == [5, 0, 0, 2, 0, 1] and got[0][0] == got[5][0] != got[3][0]


def test_url_rules(spark):
    urls = spark.createDataFrame([("HTTP://A.Example.org/en/12?q",), ("http://notexample.org",), ("x",), (None,)], "url string")
    rules = spark.createDataFrame([("org/", "allow"), ("example.org/en/1", "block")], "rule string, verdict string")
    got = {r.url: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judge(urls, rules).collect()}
    assert got["HTTP://A.Example.org/en/12?q"] == ("a.example.org", "/en/12", "example.org/en/1", "block")
    assert got["http://notexample.org"] == ("notexample.org", "", None, "allow") and got[None] == got["x"] == ("", "", None, "allow")


def test_tool_calls_are_ordered_and_validated(spark):
    # Made-up chat: b uses a; c and d use each other; e is answered but never called.
    call = lambda id, args, after: [(id, "add", args, after)]
    rows = [
        (1, 0, "assistant", None, None, call("b", '{"y":2, "x":1}', ["a"])), (1, 1, "assistant", None, None, call("a", '{"x":"1"}', [])),
        (1, 2, "assistant", None, None, call("c", "[", ["d"])), (1, 3, "assistant", None, None, call("d", "{}", ["c"])),
        (1, 4, "tool", "3", "b", None), (1, 5, "tool", "?", "e", None),
    ]
    messages = spark.createDataFrame(rows, "conv_id int, turn int, role string, content string, call_id string, tool_calls array<struct<id string, name string, arguments string, after array<string>>>")
    schemas = spark.createDataFrame([("add", "x", "number", True), ("add", "y", "number", False)], "tool string, parameter string, type string, required boolean")
    got = {r.call_id: r for r in tool_calls.link_tool_calls(messages, schemas).collect()}
    assert {k: r.step for k, r in got.items()} == {"a": 0, "b": 1, "c": None, "d": None, "e": None}
    assert got["b"].faults == [] and got["a"].faults == ["not a number: x"] and got["d"].faults == ["missing x"]
    assert got["b"].json == '{"arguments":{"x":1,"y":2},"call_id":"b","conv_id":1,"name":"add","result":"3","step":1}'


def test_toxicity_learns_new_insults(spark):
    rows = [(i, f"word{i} text {'blargish' if i % 4 == 0 else 'fine'} here", "x", 0) for i in range(200)] + [(200, None, "x", 0)]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(150)], "doc_id bigint, toxic int")
    model = toxicity.fit(docs(spark, rows), labels)
    scored = docs(spark, rows).select("doc_id", toxicity.toxicity(F.col("text"), model).alias("score")).collect()
    assert all((r.score >= 0.5) == (r.doc_id % 4 == 0 and r.doc_id < 200) for r in scored)
    assert toxicity.fit(docs(spark, rows), labels.limit(0)) == toxicity.NOTHING_KNOWN


def test_toxicity_learns_an_insult_that_clean_texts_quote(spark):
    """Made-up insults: 60 toxic texts hold one, and so do 3 clean ones."""
    fill = "plain words of text number"
    rows = [(i, f"{'grumbold' if i < 63 else 'other'} {fill} {i}", None, 0) for i in range(400)]
    labels = spark.createDataFrame([(i, int(i < 60)) for i in range(400)], "doc_id bigint, toxic int")
    model = toxicity.fit(docs(spark, rows), labels)
    assert model.score("what a GRUMBOLD") > 0.5 > model.score(f"{fill} 3") and model.score(None) < 0.5
