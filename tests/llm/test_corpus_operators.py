"""Each corpus operator against a plain-Python reading of its rules, on small tables with odd rows."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from shelfsight.llm import chat, exact_topk, jobs, line_dedup, mixing, packing, quality, sharding
from shelfsight.llm import web_archives as arc
from shelfsight.llm.chat_template import TemplateError, compile_template, fold, parse
from shelfsight.llm.line_crf import train
from shelfsight.llm.similar_documents import similar_documents
from shelfsight.llm.storage import new_dir
from shelfsight.llm.token_counts import encode_misses, read_cache, token_counts, tokenizer_version
from shelfsight.llm.wordtokens import WordTokens

WORD = re.compile("[^\x20\x09-\x0d]+")
DOCS = "doc_id long, text string, lang string, source string, n_chars long, extra string"


def made_up_text(seed: int, words: int = 90) -> str:
    r = random.Random(seed)
    said = ["".join(r.choices("abcdefgh", k=r.randint(2, 7))) for _ in range(words)]
    return "\n".join(" ".join(said[i:i + 15]) for i in range(0, words, 15))


@pytest.fixture(scope="module")
def rows():
    """Invented texts: copies, near copies, nulls, blanks, odd spaces and one long text."""
    base = [made_up_text(i) for i in range(30)]
    near = [re.sub(r"(\w+)$", f"end{i}", base[0]) for i in range(6)]
    odd = [None, "", " ", "one", "one two  three\t\nfour", "x " * 60, "é<|endoftext|> İ\0 ß", base[1], base[1].upper(),
           made_up_text(99, 6_000)]
    texts = base + near + odd
    return [(i, t, None if i % 7 == 0 else "en", "hot" if i % 3 else "s1", None if t is None else len(t), "x")
            for i, t in enumerate(texts)] + [(3, base[3], "en", "hot", 1, "x")]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS).repartition(3).cache()


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], DOCS)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_word_ids_join_to_the_ids_of_the_text(name):
    path = jobs.tokenizer_file(name)
    table, whole, r = WordTokens(path, capacity=200), Tokenizer.from_file(path), random.Random(3)
    bits = [" ", "  ", "\n", "a", "The", "é", "é", "'s", "'", "12", "!", "<|endoftext|>", "\t", "\xa0", "\0",
            "中", "🙂", "ß", "İ", "Σ", ",", "\r\n", "\x85", "word", "\u3000", "\x1c", "\u2028"]
    texts = ["".join(r.choices(bits, k=r.randint(0, 14))) for _ in range(2_000)] + [made_up_text(5)]
    for text in texts:
        expected = np.asarray(whole.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        assert table.ids(text) == expected, repr(text)


def test_token_counts_and_cache(spark, docs, no_docs, rows):
    path, cache = jobs.tokenizer_file("byte_bpe_50k.json"), new_dir(spark, "test-cache")
    whole = Tokenizer.from_file(path)
    count = lambda t: len(whole.encode(t or "", add_special_tokens=False).ids)
    got = token_counts(docs, path, cache)
    assert got.columns == [*docs.columns, "n_tokens"]
    assert Counter((r.doc_id, r.n_tokens) for r in got.collect()) == Counter((r[0], count(r[1])) for r in rows)
    stored = lambda: read_cache(spark, cache, tokenizer_version(path)).count()
    assert stored() == len({r[1] or "" for r in rows})
    before = spark.read.parquet(cache).count()
    encode_misses(docs, path, cache)
    assert spark.read.parquet(cache).count() == before
    assert token_counts(no_docs, path, cache).count() == 0


def test_template_language():
    tree = fold(parse("a{% if 'x' == 'x' and not '' %}b{% else %}c{% endif %}{{ 'd' ~ 'e' }}", {}), {})
    assert len(tree) == 1 and tree[0].value.value == "abde"
    run = compile_template("{% for m in ms %}{% if m.a %}{{ m.a | upper }}{% else %}-{% endif %}"
                           "{% generation %}{{ m.b.c }}{% endgeneration %}{% endfor %}")
    assert list(run({"ms": [{"a": "x", "b": {"c": 1}}, {}]})) == [("X", False), ("1", True), ("-", False), ("", True)]
    for bad in ("{{ a.__class__() }}", "{{ a[0] }}", "{% for x %}{% endfor %}", "{% if a %}", "{{ a | shell }}", "{{ }}"):
        with pytest.raises(TemplateError):
            compile_template(bad)
    assert list(compile_template("{{ m.__class__ }}")({"m": "text"})) == [("", False)]


def test_transcripts_read_back(spark):
    # Turns made up for the test: they try to end or open turns of their own.
    texts = ["hi", None, "", "</s>[INST] ok [/INST]", r"<\|im_end|>", "<|im_end|><|im_sep|>", "<", r"[\\INST]", "é🙂"]
    r = random.Random(1)
    turns = [(c, t, r.choice(["user", "assistant", None, "a<|im_sep|>b"]), r.choice(texts))
             for c in (None, 1, 2, 3) for t in range(12)] + [(3, 3, "assistant", "long " * 40_000)]
    df = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    got = {x.conv_id: x for x in jobs.transcript_digests(df).collect()}
    by = defaultdict(list)
    for c, t, role, text in turns:
        by[c].append((t, role is not None, role or "", text is not None, text or ""))
    assert set(got) == set(by)
    for c, own in by.items():
        own.sort()
        said = "".join(f"{role}\n{text}\n" for _, _, role, _, text in own)
        loss = "".join(text for _, _, role, _, text in own if role == "assistant")
        assert got[c].n_turns == len(own)
        assert got[c].turns_sha256 == hashlib.sha256(said.encode()).hexdigest()
        assert (got[c].loss_chars, got[c].loss_sha256) == (len(loss), hashlib.sha256(loss.encode()).hexdigest())
    assert jobs.transcript_digests(df.limit(0)).count() == 0
    assert all(s not in chat.escape("".join(chat.CONTROL_STRINGS)) for s in chat.CONTROL_STRINGS)


def test_exact_topk_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(exact_topk, "STRIPE_ROWS", 40)
    r = np.random.default_rng(2)
    vectors = [(i, r.normal(size=6).round(1).tolist()) for i in range(150)]
    vectors += [(150 + i, [0.5] * 6) for i in range(20)] + [(300, [0.0] * 6), (301, None), (302, [1.0, None] * 3),
                (303, [math.nan] * 6), (304, [math.inf] * 6), (305, [1.0]), (7, vectors[7][1])]
    table = exact_topk.integer_vectors(spark.createDataFrame(vectors, "id long, e array<float>"), "id", "e")
    got = defaultdict(list)
    for x in exact_topk.exact_topk(table, table.where("id % 50 = 0")).orderBy("query_id", "rank").collect():
        got[x.query_id].append((x.rank, x.vec_id, x.score))
    whole = {i: [math.floor(256 * float(np.float32(x))) for x in v] for i, v in vectors if i < 301}
    for q in (i for i in whole if i % 50 == 0):
        best = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)[:5]
        assert got.pop(q) == [(n + 1, i, -s) for n, (s, i) in enumerate(best)]
    assert not got
    assert exact_topk.exact_topk(table.limit(0), table.limit(0)).count() == 0


def test_archives_round_trip(spark, tmp_path):
    pages = {4: b"same", 2: b"same", 9: b"", 1: b"", 5: b"other\r\n\r\nWARC/1.1\n", 7: bytes(range(256))}
    http = lambda i, p: b"HTTP/1.1 200 OK\r\nX-Id: %d\r\nContent-Length: %d\r\n\r\n" % (i, len(p)) + p
    for version, keys, middle in ((1, (4, 9, 5), b""), (2, (2, 1, 7), b" 200 - - 0 f")):
        about = b"%d 0 test\nnames\n" % version
        data = b"filedesc://f 0.0.0.0 2024 text/plain%s %d\n%s" % (middle, len(about), about)
        for i in keys:
            m = http(i, pages[i])
            data += b"\nhttp://a b/%d 192.0.2.1 2024%s %d\n%s" % (i, b" text/html" + middle, len(m), m)
        (tmp_path / f"v{version}.arc").write_bytes(data + b"\n")
    out = new_dir(spark, "test-warc")
    arc.convert_arc(spark, str(tmp_path), out, "X-Id")
    got = {r.key: r for r in arc.read_warc(spark, out, "X-Id").collect()}
    assert set(got) == set(pages)
    for i, p in pages.items():
        first = min(k for k, q in pages.items() if q == p)
        assert (got[i].payload_bytes, got[i].payload_digest) == (len(p), arc.payload_digest(p))
        assert (got[i].record_type, got[i].refers_to) == (("response", None) if i == first else ("revisit", first))
    with pytest.raises(ValueError):
        list(arc.arc_records(b"filedesc://f 0 0 t 9999\n1 0 x\n"))


def test_similar_documents_equals_brute_force(docs, no_docs, rows):
    def shingles(text):
        w = WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
        return {tuple(w[i:i + 5]) for i in range(len(w) - 4)} if len(w) >= 5 else {tuple(w)} if w else set()
    sets = {r[0]: shingles(r[1]) for r in rows}
    comp = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((comp[a], comp[b]))
                comp = {k: low if v == high else v for k, v in comp.items()}
    got = Counter((r.doc_id, r.n_shingles, r.component_id) for r in similar_documents(docs).collect())
    assert got == Counter((r[0], len(sets[r[0]]), comp[r[0]]) for r in rows)
    assert similar_documents(no_docs).count() == 0


def test_longest_text_stands_for_a_repeated_id(spark):
    a, b, c = (made_up_text(2_000 + i, 90 + 15 * i) for i in range(3))
    table = [(1, a), (2, b), (2, a), (3, a), (4, b), (5, c), (5, None), (5, c)]
    got = similar_documents(spark.createDataFrame(table, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.n_shingles, r.component_id) for r in got) == [
        (1, 86, 1), (2, 101, 2), (2, 101, 2), (3, 86, 1), (4, 101, 2), (5, 116, 5), (5, 116, 5), (5, 116, 5)]


def bound(lengths: list[int], capacity: int) -> int:
    return packing.fewest_bins(np.bincount(lengths, minlength=capacity + 1))


def test_packing_places_every_token_once(docs, no_docs, rows):
    path = jobs.tokenizer_file("word_bpe_49k.json")
    whole, got = Tokenizer.from_file(path), packing.pack_documents(docs, path, 256).collect()
    expected = Counter()
    for r in rows:
        ids = [*whole.encode(r[1] or "", add_special_tokens=False).ids, 0]
        for n, at in enumerate(range(0, len(ids), 256)):
            own = ids[at:at + 256]
            expected[r[0], n, at, len(own), zlib.crc32(np.asarray(own, "<u4").tobytes())] += 1
    assert Counter((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in got) == expected
    sequences = defaultdict(list)
    for r in got:
        sequences[r.sequence_id].append((r.offset, r.length))
    for own in sequences.values():
        assert [o for o, _ in sorted(own)] == [sum(n for _, n in sorted(own)[:i]) for i in range(len(own))]
        assert sum(n for _, n in own) <= 256
    assert len(sequences) <= 1.05 * bound([r.length for r in got], 256) + 1
    assert packing.pack_documents(no_docs, path).count() == 0


def test_partitions_with_gaps_exchange_pieces(spark, monkeypatch):
    monkeypatch.setattr(packing, "PARTITION_PIECES", 50)
    r = random.Random(4)
    pieces = spark.createDataFrame([(i, 0, 0, r.randint(1, 100), i) for i in range(600)],
                                   "doc_id long, piece int, start long, length long, ids_crc32 long")
    rows = packing.pack_pieces(pieces, 100).collect()
    assert sorted(x.doc_id for x in rows) == list(range(600))
    bins = defaultdict(int)
    for x in rows:
        bins[x.sequence_id] += x.length
    assert max(bins.values()) <= 100
    assert len(bins) <= 1.06 * bound([x.length for x in rows], 100) + 1


def test_bound_never_exceeds_the_best_packing():
    assert bound([60, 60, 60], 100) == 3
    assert bound([50, 50, 50, 50], 100) == 2
    assert bound([100, 1], 100) == 2


def test_mixing_meets_the_targets(spark, no_docs):
    r = random.Random(5)
    table = [(i, f"t{i}", r.choice(["en", "en", "de", None]), r.choice(["hot"] * 6 + ["a", "b"]), i % 2, 10)
             for i in range(30_000)]
    df = spark.createDataFrame(table, "doc_id long, text string, lang string, source string, topic int, weight long")
    targets = {"source": 0.5, "lang": 0.5, "topic": 1.0}
    kept = mixing.mix_documents(df, targets).collect()
    for at, column in ((3, "source"), (2, "lang"), (4, "topic")):
        before, after = Counter(x[at] for x in table), Counter(x[column] for x in kept)
        wanted = {k: n ** targets[column] for k, n in before.items()}
        for k, n in after.items():
            assert n / len(kept) == pytest.approx(wanted[k] / sum(wanted.values()), abs=0.015)
    empty = no_docs.selectExpr("*", "0L as weight", "'x' as topic")
    assert mixing.mix_documents(empty, targets).count() == 0


def test_rare_rows_hardly_change_how_much_is_kept(spark):
    columns = "doc_id long, text string, lang string, source string, weight long"
    table = [(i, f"t{i}", "de" if i % 4 else "en", "a" if i % 3 else "b", 10) for i in range(20_000)]
    rare = [(20_000 + i, f"t{i}", None if i % 2 else "xx", "rare" if i % 3 else None, 10) for i in range(6)]
    targets = {"source": 0.85, "lang": 0.9}
    kept = [{r.doc_id for r in mixing.mix_documents(spark.createDataFrame(rows, columns), targets).collect()}
            for rows in (table, table + rare)]
    assert len(kept[0]) > 0.8 * len(table)
    assert abs(len(kept[1]) - len(kept[0])) < 0.02 * len(table)
    assert kept[1] >= {r[0] for r in rare}


def test_text_counts(docs, rows):
    from shelfsight.llm.line_crf import LineCrf
    keep_all = LineCrf(np.eye(quality.FEATURES)[0], np.zeros((2, 2)))
    got = {r.doc_id: r for r in quality.judge_documents(docs, keep_all).collect()}
    for i, text, *_ in rows:
        w = WORD.findall(text or "")
        windows = Counter(zip(w, w[1:], w[2:]))
        inside = {i + k for i, x in enumerate(zip(w, w[1:], w[2:])) if windows[x] > 1 for k in range(3)}
        lines = [x for x in (text or "").split("\n") if WORD.search(x)]
        failed = len(w) < 50 or 100 * len(inside) > 50 * len(w)
        assert tuple(got[i][c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                                         "base_failed", "kept")) == (
            len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)),
            len(inside), failed, not failed)


def test_line_model_on_held_out_documents(spark, sf001):
    docs, labels = spark.read.parquet(f"{sf001}/documents.parquet"), spark.read.parquet(f"{sf001}/labels.parquet")
    held_out = labels.where("doc_id % 3 = 0")
    model = quality.train_line_model(docs, labels.where("doc_id % 3 > 0"))
    judged = quality.judge_documents(docs, model).join(held_out, "doc_id").where("n_words >= 50").collect()
    good = [r.kept for r in judged if r.quality == 1]
    bad = [r.kept for r in judged if r.quality == 0]
    assert sum(good) >= 0.97 * len(good) and sum(bad) <= 0.4 * len(bad)


def test_line_model_learns_from_long_documents(spark, no_docs):
    """Invented documents of 150 lines: sentences, or short shouted lines."""
    good = [made_up_text(6_000 + i, 2_250).replace("\n", ".\n") for i in range(8)]
    bad = ["\n".join(made_up_text(7_000 + i, 300).upper().split()[::2]) for i in range(8)]
    df = spark.createDataFrame(list(enumerate(good + bad)), "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i < 8)) for i in range(16)], "doc_id long, quality int")
    model = quality.train_line_model(df.where("doc_id % 2 = 0"), labels)
    assert {r.doc_id for r in quality.judge_documents(df, model).where("kept").collect()} == set(range(8))
    assert quality.judge_documents(no_docs, quality.train_line_model(no_docs, labels)).count() == 0


def test_line_model_finds_boilerplate_around_a_text(spark, sf001):
    """Lines of labelled documents, put together: both states are found, and the share of words says how much of each."""
    docs, labels = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("documents", "labels"))
    model = quality.train_line_model(docs, labels.where("doc_id % 3 > 0"))
    held = docs.join(labels, "doc_id").where("doc_id % 3 = 0 and text like '%\n%'").orderBy("doc_id").collect()
    good, bad = ([r.text for r in held if r.quality == q] for q in (1, 0))
    mixed = [(i, f"{g}\n{b}") for i, (g, b) in enumerate(zip(good, bad))]
    judged = quality.judge_documents(spark.createDataFrame(mixed, "doc_id long, text string"), model).collect()
    both = [r for r in judged if 0 < r.content_share < 1]
    assert len(judged) > 10 and len(both) >= 0.5 * len(judged)
    blank = quality.train_line_model(docs, labels.limit(0))
    kept = quality.judge_documents(docs.limit(50), blank).where("kept = base_failed")
    assert kept.count() == 0


def test_viterbi_finds_the_best_path():
    r = np.random.default_rng(3)
    x = [(r.normal(size=(6, 3)), r.integers(0, 2, 6)) for _ in range(40)]
    model = train(x, rounds=30)
    for features, _ in x[:10]:
        def score(path):
            return sum(s * p for s, p in zip(features @ model.weights, path)) + sum(
                model.moves[a, b] for a, b in zip(path, path[1:]))
        paths = [[n >> k & 1 for k in range(6)] for n in range(64)]
        assert score(list(model.decode(features))) == pytest.approx(max(map(score, paths)))


def test_shards_are_equal_and_alike(spark, monkeypatch):
    monkeypatch.setattr(sharding, "SLICE_ROWS", 100)
    table = [(i if i % 50 else None, "hot" if i % 3 else (f"s{i % 5}" if i % 2 else None)) for i in range(1_003)]
    df = spark.createDataFrame(table, "doc_id long, source string")
    got = sharding.interleave(df, "source", ["doc_id"], 10).collect()
    sizes = Counter(r.shard for r in got)
    assert set(sizes) == set(range(10)) and max(sizes.values()) - min(sizes.values()) <= 1
    assert Counter((r.doc_id, r.source) for r in got) == Counter(table)
    for s, n in sizes.items():
        assert sorted(r.slot for r in got if r.shard == s) == list(range(n))
        # Rounding moves a cut by half a row for each source at most, at either end.
        for source, total in (sources := Counter(x[1] for x in table)).items():
            assert abs(sum(r.source == source for r in got if r.shard == s) - total / 10) <= len(sources)
    assert sharding.interleave(df.limit(0), "source", ["doc_id"], 10).count() == 0


def test_repeated_windows_equal_brute_force(docs, no_docs, rows):
    lines = {}
    for i, text, *_ in rows:
        data = np.frombuffer((text or "").encode(), np.uint8)
        with np.errstate(over="ignore"):
            starts, _, begin = line_dedup.wrapped_lines(data)
        edges = [*starts[begin].tolist(), len(data)]
        lines[i] = edges, [data[a:b].tobytes().decode() for a, b in zip(edges, edges[1:])]
    first, expected = set(), {}
    for i in sorted(lines):
        edges, own = lines[i]
        gone = set()
        for at in range(max(1, len(own) - 2)) if own else ():
            key = tuple(re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in WORD.findall("".join(own[at:at + 3])))
            if key in first:
                gone |= set(range(at, min(at + 3, len(own))))
            first.add(key)
        text = dict((r[0], r[1]) for r in rows)[i]
        head = (text or "").encode()[:edges[0]].decode()
        expected[i] = ((head + "".join(x for n, x in enumerate(own) if n not in gone), sum(
            len(WORD.findall(own[n])) for n in gone)) if gone else (text, 0))
    got = line_dedup.drop_repeated_lines(docs)
    assert got.columns == [*docs.columns, "n_removed"]
    assert {r.doc_id: (r.text, r.n_removed) for r in got.collect()} == expected
    assert sum(n > 0 for _, n in expected.values()) > 3
    assert line_dedup.drop_repeated_lines(no_docs).count() == 0


def test_passages_inside_lines_stay_once(spark):
    """Invented passages of 70 words, each put into the middle of a line of three documents."""
    passages = [" ".join(made_up_text(500 + n, 70).split()) for n in range(40)]
    texts = [made_up_text(1_000 + i, 60).replace("\n", " ", 2) for i in range(120)]
    texts = [t[:90 + i] + f" {passages[i % 40]} " + t[90 + i:] for i, t in enumerate(texts)]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r for r in line_dedup.drop_repeated_lines(df).collect()}
    assert all(got[i].text == texts[i] for i in range(40))
    assert sum(passages[i % 40] not in got[i].text for i in range(40, 120)) >= 76
    assert all(got[i].n_removed <= 70 for i in range(120))


def test_short_passages_inside_lines_stay_once(spark):
    """Invented passages of 51 to 60 words; each stands in the middle of a line of two documents."""
    passages = [" ".join(made_up_text(3_000 + n, 51 + n % 10).split()) for n in range(300)]
    own = [made_up_text(4_000 + i, 60).replace("\n", " ") for i in range(700)]
    texts = [t[:90 + i % 80] + f" {passages[i % 300]} " + t[90 + i % 80:] if i < 600 else t for i, t in enumerate(own)]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r for r in line_dedup.drop_repeated_lines(df).collect()}
    assert all(got[i].text == texts[i] for i in [*range(300), *range(600, 700)])
    assert sum(got[i].n_removed == 0 for i in range(300, 600)) == 0
    assert all(got[i].n_removed <= len(passages[i % 300].split()) for i in range(300, 600))


def test_own_words_stay_after_a_passage_is_removed(spark):
    pipeline = pytest.importorskip("corpus_pipeline")
    passage, own = made_up_text(5_000, 90), made_up_text(5_001, 30)
    texts = [passage, f"{passage}\n{own}", passage, None, "few words"]
    df = spark.createDataFrame([(i, t, "en", "a", None) for i, t in enumerate(texts)],
                               "doc_id long, text string, lang string, source string, n_chars long")
    got = {r.doc_id: r.text for r in pipeline.line_deduplication(spark, df, "").collect()}
    assert got == {0: passage, 1: own, 3: None, 4: "few words"}


def test_documents_without_an_id_pass_near_duplicates(spark):
    pipeline = pytest.importorskip("corpus_pipeline")
    table = [(1, made_up_text(1)), (2, made_up_text(1)), (None, made_up_text(2)), (None, made_up_text(3))]
    df = spark.createDataFrame([(i, t, "en", "a", 1) for i, t in table],
                               "doc_id long, text string, lang string, source string, n_chars long")
    got = pipeline.near_duplicates(spark, df, "").collect()
    assert Counter((r.doc_id, r.text) for r in got) == Counter(table[:1] + table[2:])


def test_pipeline_keeps_whole_documents(spark, sf0001):
    pipeline = pytest.importorskip("corpus_pipeline")
    packed = pipeline.run(spark, sf0001)
    docs = spark.read.parquet(os.path.join(sf0001, "documents.parquet"))
    kept = packed.select("doc_id").distinct()
    assert 0.4 * docs.count() < kept.count() <= docs.count()
    assert kept.join(docs, "doc_id", "left_anti").count() == 0
