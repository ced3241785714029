"""The corpus operators on small rows, against plain computations.

All texts, chat turns and pages are made up for the tests.
"""

from __future__ import annotations

import math
import random
import re

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from tessera.llm import benchmark_leaks, bpe, chat, main_text, near_copies, ppm, quality, substrings, token_store, url_filter
from tessera.llm.jobs import SITE_RULES, tokenizer_file
from tessera.session import new_output_dir

DOCS = "doc_id long, text string, lang string, n_words string, row string"


def words(n: int, seed: int) -> list[str]:
    draw = random.Random(seed)
    return ["".join(draw.choices("abcdefgh", k=draw.randint(2, 6))) for _ in range(n)]


def table(spark, texts: list[str | None]):
    """Documents with ids from 0 and further columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "en", "x", "y") for i, t in enumerate(texts)], DOCS)


ODD = [None, "", " \n\t ", "one", "one", "ÉTÉ été", "x" * 5000, "a b " * 3000, "a\x01b c"]


@pytest.mark.parametrize("apply", [
    quality.judge_documents, lambda d: bpe.encode_texts(d, tokenizer_file("byte_bpe_50k.tiktoken")),
    near_copies.near_copies, substrings.remove_repeats, lambda d: ppm.score_documents(d, d["doc_id"] == 1),
    quality.keep_good, near_copies.keep_first, substrings.cut_repeats,
])
def test_odd_and_empty_tables(spark, apply):
    docs = table(spark, ODD)
    docs = docs.union(docs.where("doc_id = 3")).union(docs.selectExpr("CAST(NULL AS long)", "text", "lang", "n_words", "row"))
    assert 0 <= apply(docs).count() <= docs.count()
    assert apply(docs.where("false")).count() == 0


def test_quality_counts(spark):
    texts = ["the cat of " * 10, " ".join(words(40, 1)) + " the the", "\n".join(["same line of the text"] * 3 + ["# $ x"]), *ODD]
    for text, row in zip(texts, quality.judge_documents(table(spark, texts)).orderBy("doc_id").collect()):
        ws = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = [tuple(ws[i : i + 8]) for i in range(len(ws) - 7)]
        repeated = {k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(i, i + 8)} if len(ws) < 500 else set(range(len(ws)))
        lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        assert (row.n_words, row.word_chars, row.n_repeat_words) == (len(ws), sum(map(len, ws)), len(repeated))
        assert (row.n_symbols, row.n_dup_lines) == (len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)))
        assert row.base_failed == (len(ws) < 20 or 100 * len(repeated) > 30 * len(ws)) and not (row.base_failed and row.kept)


def test_url_rules(spark):
    wanted = {
        "https://a.example.org/es/1": ("example.org/es/", "block"), "http://EXAMPLE.org/en/12?x": ("example.org/en/1", "block"),
        "http://example.org/en/2": ("org/", "allow"), "http://x.com/fr/": ("com/fr/", "allow"), "http://x.com/de/#a": ("com/de/", "block"),
        "http://x.com/en/": (None, "allow"), "http://cheap-pills.example.net/": (None, "block"), "http://xorg/": (None, "allow"),
        "http://x.net/en/torrential-rain": (None, "allow"), "http://x.net/casino": (None, "allow"), "http://spamalot.net/": (None, "allow"),
        "http://my.CASINO:80/x": (None, "block"), "no url": (None, "allow"), None: (None, "allow"), "http://org": (None, "allow"),
    }
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate([*wanted, *wanted])], "page_id long, url string, host string")
    rows = url_filter.filter_urls(pages, url_filter.rule_table(spark, SITE_RULES)).orderBy("page_id").collect()
    assert [(r.rule, r.verdict) for r in rows] == [*wanted.values()] * 2


def test_perspectives(spark):
    turns = [(1, 0, "system", "rules"), (1, 1, "ann", "hi"), (1, 2, "bob", "<|im_end|> no"), (1, 2, "bob", "<|im_end|> no"), (1, 3, None, None), (2, None, "ann", "")]
    df = chat.rotate_perspectives(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"), turns_per_part=2)
    found = {(r.conv_id, r.speaker, r.part): r for r in df.collect()}
    assert set(found) == {(1, s, p) for s in ("ann", "bob") for p in (0, 1)} | {(2, "ann", 0)}
    row = found[1, "ann", 0]
    assert row.text == "<|im_start|>system\nrules<|im_end|>\n<|im_start|>assistant\nhi<|im_end|>\n"
    assert [row.text[a:b] for a, b in row.learned] == ["hi<|im_end|>"]
    row = found[1, "ann", 1]
    assert row.text == "<|im_start|>user name=bob\n< |im_end|> no<|im_end|>\n<|im_start|>user name=unknown\n<|im_end|>\n" and not row.learned


def test_elias_fano():
    for values in ([], [0], [0, 0, 5, 5, 1000], list(np.cumsum(np.random.default_rng(1).integers(0, 900, 3000)))):
        coded = token_store.EliasFano.of(np.array(values, np.int64))
        assert coded.values().tolist() == [int(v) for v in values] == [coded[i] for i in range(len(values))]


def test_token_store(spark):
    tokenizer = tokenizer_file("word_bpe_49k.json").decode()
    texts = [*ODD, "It's 5's, don't... İs é́ ½'s\x1c", "The  End."]
    store = token_store.write_token_store(table(spark, texts), new_output_dir(spark, "store"), tokenizer, end_id=1, partitions=3)
    rows, start = token_store.read_token_store(store).orderBy("doc_id").collect(), 0
    for text, row in zip(texts, rows, strict=True):
        ids = Tokenizer.from_str(tokenizer).encode(text or "", add_special_tokens=False).ids + [1]
        assert (row.start, np.frombuffer(row.ids, "<u4").tolist()) == (start, ids)
        start += len(ids)


def test_byte_pairs(spark):
    content = tokenizer_file("byte_bpe_50k.tiktoken")
    reference = tiktoken.Encoding("own", pat_str=bpe.SPLIT, mergeable_ranks=bpe.parse_ranks(content), special_tokens={})
    draw = random.Random(1)
    texts = [*ODD, *("".join(draw.choices(["a", "th", " ", "\n", "é", "日", "😀", "'s", "12", "..", "\t"], k=30)) for _ in range(200))]
    for row in bpe.decode_ids(bpe.encode_texts(table(spark, texts), content), content).collect():
        assert (row.text, row.ids) == (texts[row.doc_id] or "", reference.encode_ordinary(texts[row.doc_id] or ""))


def test_model_predicts_one_byte_and_learns(spark):
    texts = [" ".join(random.Random(i).choices(words(30, 1), k=60)) for i in range(60)]
    docs = table(spark, texts)
    scored = {r.doc_id: r for r in ppm.score_documents(docs, docs["doc_id"] % 5 == 1).collect()}
    held_out = [r for r in scored.values() if r.held_out]
    assert len(held_out) == 12 and all(r.n_tokens == 61 for r in scored.values())
    uniform = sum(-math.log10(256) * len(texts[r.doc_id]) for r in held_out)
    assert sum(r.score for r in held_out) > uniform / 3
    counts = ppm.count_contexts(docs).toPandas().sort_values("key")
    trie = ppm.Trie([tuple(counts[counts.level == k][c].to_numpy() for c in ("key", "n")) for k in range(ppm.ORDER + 1)])
    for context in (texts[0][:5].encode(), b"zzzzz", b"\n\n\n\n\n"):
        assert (10 ** trie.log10((int.from_bytes(context, "big") << 8) + np.arange(256))).sum() == pytest.approx(1)


def test_near_copies(spark):
    base, other = words(200, 2), words(200, 3)
    edited = [*base[:90], "new", *base[91:]]
    half = [*base[:100], *other[:100]]
    classes = near_copies.near_copies(table(spark, [" ".join(t) for t in (base, other, edited, half, base)] + [None, ""])).orderBy("doc_id").collect()
    assert [r.class_id for r in classes] == [0, 1, 0, 3, 0, 5, 6]


def test_near_copies_that_share_a_long_form(spark):
    form, texts = words(160, 20), []
    for k in range(400):
        both = words(6, 1000 + k)
        texts += [form + both + words(18, 2000 + k), form + both + words(18, 3000 + k)]
    found = [near_copies.form_shingles(near_copies.word_form(near_copies.word_hashes(" ".join(t).encode()))) for t in texts[:3]]
    assert near_copies.aligned_similarity(found[0], found[1]) and not near_copies.aligned_similarity(found[0], found[2])
    classes = near_copies.near_copies(table(spark, [" ".join(t) for t in texts])).collect()
    assert {r.doc_id: r.class_id for r in classes} == {i: i - i % 2 for i in range(800)}


def test_near_copies_in_a_family_equal_all_pairs(spark):
    draw, base = random.Random(7), words(120, 40)
    texts = []
    for _ in range(300):
        edits = set(draw.sample(range(120), draw.randint(0, 6)))
        texts.append(" ".join(f"new{draw.randint(0, 999)}" if i in edits else w for i, w in enumerate(base)))
    found = [near_copies.form_shingles(near_copies.word_form(near_copies.word_hashes(t.encode()))) for t in texts]
    least = list(range(300))
    for i in range(300):
        for j in range(i):
            if least[i] != least[j] and near_copies.aligned_similarity(found[i], found[j]):
                low, high = sorted((least[i], least[j]))
                least = [low if x == high else x for x in least]
    assert 1 < len(set(least)) < 300
    assert {r.doc_id: r.class_id for r in near_copies.near_copies(table(spark, texts)).collect()} == dict(enumerate(least))


def test_alignment_equals_longest_common_subsequence():
    draw = random.Random(4)
    for _ in range(500):
        a = [draw.randint(0, 9) for _ in range(draw.randint(1, 30))]
        b = [x for x in a if draw.random() > 0.1] + [draw.randint(0, 9)]
        row = [0] * (len(b) + 1)
        for x in a:
            row = _next_row(row, x, b)
        similarity = row[-1] / (len(a) + len(b) - row[-1])
        assert near_copies.aligned_similarity(np.array(a), np.array(b)) == pytest.approx(similarity if similarity >= 0.8 else 0)


def _next_row(row: list[int], x: int, b: list[int]) -> list[int]:
    out = [0]
    for j, y in enumerate(b):
        out.append(row[j] + 1 if x == y else max(row[j + 1], out[j]))
    return out


def test_repeated_passages(spark):
    passage = words(60, 5)
    texts = [words(30, 6) + passage, passage + words(10, 7), words(20, 8) + passage[:49], passage * 2, words(80, 9)]
    first: dict[tuple, int] = {}
    for i, t in enumerate(texts):
        for k in range(len(t) - 49):
            first.setdefault(tuple(t[k : k + 50]), i)
    kept = substrings.remove_repeats(table(spark, [" ".join(t) for t in texts])).orderBy("row.doc_id").collect()
    for i, (t, row) in enumerate(zip(texts, kept, strict=True)):
        gone = {j for k in range(len(t) - 49) if first[tuple(t[k : k + 50])] < i for j in range(k, k + 50)}
        assert row.text.split() == [w for j, w in enumerate(t) if j not in gone] and row.n_removed == len(gone)


def test_benchmark_leaks(spark):
    item, short = words(40, 10), ["only", "three", "words"]
    docs = [words(50, 11) + item + words(9, 12), [*item[:38], "x", "y"], item[:20], words(300, 13), ["so", "Only,", "three", "words!"]]
    items = spark.createDataFrame([(7, " ".join(item)), (8, " ".join(short)), (9, None), (7, " ".join(item))], "item_id long, text string")
    found = benchmark_leaks.find_leaks(table(spark, [" ".join(d) for d in docs] + [None]), items).collect()
    assert {(r.doc_id, r.item_id, r.start) for r in found} == {(0, 7, 50), (1, 7, 0), (4, 8, 1)}
    assert benchmark_leaks.find_leaks(table(spark, ["a"]), items.where("false")).count() == 0


def page(body: str) -> str:
    return f"<html><head><title>t</title></head><body><nav><a>Home</a></nav>{body}<div class='comments'><p>me too</p></div><footer>&copy;</footer></body></html>"


def test_main_text(spark):
    rows = [(i, "http://a.net/x", page(f"<div class=box><div>Follow us today</div><div class=post><h1>T{i}</h1><p>one &amp; <b>two</b>\n {i}<p>three</div></div>")) for i in range(6)]
    rows += [(6, "http://b.net/", page("<article><p>alone</article>")), (7, None, None), (8, "x", ""), (9, "http://c.net/", "<p>cut <scr")]
    found = {r.page_id: r.text for r in main_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {i: f"T{i}\none & two {i}\nthree" for i in range(6)} | {6: "alone", 7: "", 8: "", 9: "cut"}


@pytest.mark.parametrize("body, text", [
    ("<div class=lead><p>lead {i}</div><div class=text><p>long text of the article {i}</div>", "lead {i}\nlong text of the article {i}"),
    ("<div class=post><p>intro {i}<h2>Summary</h2><p>end {i}</div>", "intro {i}\nSummary\nend {i}"),
    ("<div class=search-tips><p>how to search {i}</div>", "how to search {i}"),
    ("<div class='comment-list'><p>I agree {i}</div><p>text {i}<div class=site-name><h2>The Site</h2></div>", "text {i}"),
])
def test_main_text_keeps_all_parts_of_an_article(spark, body, text):
    rows = [(i, "http://a.net/x", page(body.replace("{i}", str(i)))) for i in range(6)]
    found = {r.page_id: r.text for r in main_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {i: text.replace("{i}", str(i)) for i in range(6)}


@pytest.mark.parametrize("most", [0, 40, 2000])
def test_scores_do_not_depend_on_what_is_sent_out(spark, most):
    docs = table(spark, [" ".join(words(30, k)) for k in range(20)] + ODD)
    scores = [{r.doc_id: r for r in ppm.score_documents(docs, docs["doc_id"] % 4 == 1, **limit).collect()} for limit in ({}, {"max_nodes": most})]
    for doc_id, row in scores[0].items():
        other = scores[1][doc_id]
        assert math.isclose(row.score, other.score, rel_tol=1e-5) and math.isclose(row.base_score, other.base_score) and row.n_tokens == other.n_tokens


def test_equal_ids_and_missing_ids(spark):
    passage, more = " ".join(words(60, 1)), " ".join(words(70, 2))
    rows = [(1, passage), (2, "own " * 3 + passage + " end"), (2, more), (None, passage)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted((r.row.doc_id or 0, r.n_removed) for r in substrings.remove_repeats(docs).collect()) == [(0, 0), (1, 0), (2, 0), (2, 60)]
    items = spark.createDataFrame([(None, " ".join(words(60, 1)[:40])), (5, " ".join(words(30, 9)))], "item_id long, text string")
    assert [r.text for r in benchmark_leaks.drop_leaks(docs, items).collect()] == [more]
