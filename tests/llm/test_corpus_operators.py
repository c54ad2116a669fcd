"""The corpus operators against plain Python on small rows, odd ones included."""

import collections
import gzip
import io
import os
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from blobshift.llm import chat, fingerprints, frames, line_dedup, mixing, near_duplicates, packing, toxicity, url_filter, vector_search, warc

DOCS = "doc_id bigint, text string, source string, key string"
LONG = " ".join(f"word{i}" for i in range(30_000))
#: Made-up texts: nulls, an empty one, a very long one, repeated rows, and a column named as one that operators use inside.
ROWS = [
    (1, "Shared line\nalpha beta gamma\n", "a", "x"),
    (2, " shared LINE \t\none two three four five six seven", "a", "x"),
    (3, None, None, None),
    (4, "", "b", "x"),
    (None, "shared line", "b", "x"),
    (5, LONG, "b", "x"),
    (6, LONG + " and more", "c", "x"),
    (7, "one two three", "c", "x"),
    (7, "one two three", "c", "x"),
    (8, "héllo wörld 你好 　 end", "c", "x"),
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, DOCS)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], DOCS)


def test_shared_lines_go_and_others_stay_in_order(docs, none):
    out = line_dedup.drop_shared_lines(docs, min_docs=3).collect()
    assert sorted((r.doc_id or 0, r.text, r.n_lines, r.n_dropped, r.key or "") for r in out) == sorted(
        (i or 0, t, n, d, k or "")
        for (i, _, _, k), (t, n, d) in zip(
            ROWS,
            [("alpha beta gamma\n", 3, 1), ("one two three four five six seven", 2, 1), ("", 1, 0), ("", 1, 0), ("", 1, 1),
             (LONG, 1, 0), (LONG + " and more", 1, 0), ("one two three", 1, 0), ("one two three", 1, 0), (ROWS[9][1], 1, 0)],
            strict=True,
        )
    )
    assert line_dedup.drop_shared_lines(none).count() == 0


def test_saved_rows_take_less_room_than_by_default(docs, scratch):
    docs.coalesce(1).write.parquet(f"{scratch}/plain")
    room = lambda df: sum(os.path.getsize(f.removeprefix("file://")) for f in df.inputFiles())
    saved = frames.save(docs.coalesce(1), "docs")
    assert room(saved) < 0.8 * room(docs.sparkSession.read.parquet(f"{scratch}/plain"))
    assert saved.exceptAll(docs).isEmpty() and docs.exceptAll(saved).isEmpty()


def test_packing_gives_every_piece_one_place(docs, none):
    tokenizers = pytest.importorskip("tokenizers")
    folder = os.environ["TOKENIZER_DIR"]
    own = tokenizers.Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    vocabulary = f"{folder}/byte_bpe_50k.tiktoken"
    out = packing.pack(packing.token_pieces(docs, vocabulary, capacity=64), capacity=64).toPandas()
    want = collections.Counter()
    for doc_id, text, *_ in ROWS:
        ids = [*own.encode(text or "", add_special_tokens=False).ids, 2]
        cuts = [0, *range((len(ids) - 1) % 64 + 1, len(ids) + 1, 64)]
        for piece, (a, b) in enumerate(zip(cuts, cuts[1:])):
            want[doc_id or -1, piece, a, b - a, zlib.crc32(np.array(ids[a:b], "<u4").tobytes())] += 1
    got = out.fillna({"doc_id": -1})[["doc_id", "piece", "start", "length", "ids_crc32"]]
    assert collections.Counter(tuple(map(int, r)) for r in got.itertuples(index=False)) == want
    for _, sequence in out.sort_values("offset").groupby("sequence_id"):
        assert (sequence["offset"] == sequence["length"].cumsum().shift(fill_value=0)).all()
        assert sequence["length"].sum() <= 64
    assert packing.pack(packing.token_pieces(none, vocabulary)).count() == 0


def test_sequences_hold_the_tokens_of_all_texts(spark, docs):
    tiktoken = pytest.importorskip("tiktoken")
    ranks = packing.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    own = tiktoken.Encoding("own", pat_str=packing.SPLIT, mergeable_ranks=ranks, special_tokens={})
    out = corpus_pipeline.pack_sequences(spark, docs, "").toPandas().sort_values(["sequence_id", "offset"])
    assert (out["ids"].map(len) == out["length"]).all()
    assert out.groupby("sequence_id")["length"].sum().max() <= 1024
    texts = collections.Counter(t or "" for _, t, *_ in ROWS if t not in (LONG, LONG + " and more"))
    whole = out[~out["doc_id"].isin([5, 6])]
    assert collections.Counter(own.decode(list(ids)[:-1]) for ids in whole["ids"]) == texts
    for doc_id, text in ((5, LONG), (6, LONG + " and more")):
        ids = np.concatenate(out[out["doc_id"] == doc_id].sort_values("piece")["ids"].tolist())
        assert own.decode(ids[:-1].tolist()) == text and ids[-1] == 2


def test_token_ids_move_as_16_bits_and_come_back_whole(spark, docs):
    out = corpus_pipeline.pack_sequences(spark, docs, "")
    assert spark.read.parquet(*out.inputFiles()).schema["ids"].dataType.simpleString() == "array<smallint>"
    assert out.schema["ids"].dataType.simpleString() == "array<int>"
    assert all(zlib.crc32(np.array(r.ids, "<u4").tobytes()) == r.ids_crc32 for r in out.collect())


def test_fillings_use_each_piece_once_and_waste_little():
    counts = np.bincount(np.random.default_rng(3).integers(1, 101, 3000), minlength=101)
    fillings = packing.plan_fillings(counts, 100)
    used = np.zeros(101, dtype=int)
    for filling, times in fillings:
        assert sum(n * k for n, k in filling.items()) <= 100
        for n, k in filling.items():
            used[n] += k * times
    assert (used == counts).all()
    assert sum(times for _, times in fillings) <= 1.02 * (counts @ np.arange(101)) / 100


def test_near_copies_share_a_class(spark, docs, none):
    words = [f"w{i}" for i in range(200)]
    more = [(20, " ".join(words)), (21, " ".join([*words[:195], "other"])), (22, " ".join(words[::-1]))]
    rows = docs.select("doc_id", "text").union(spark.createDataFrame(more, "doc_id bigint, text string"))
    got = collections.Counter((r.doc_id, r.class_id) for r in near_duplicates.near_duplicates(rows).collect())
    assert got == collections.Counter(
        [(1, 1), (2, 2), (3, 3), (4, 3), (None, None), (5, 5), (6, 5), (7, 7), (7, 7), (8, 8), (20, 20), (21, 20), (22, 22)]
    )
    assert near_duplicates.keep_one(rows).count() == 9
    assert near_duplicates.near_duplicates(none).count() == 0


def test_near_copies_among_many_pages_of_one_template(spark):
    # made-up pages: any two are 0.79 alike, and every second one is 0.83 like the one before it
    frame = " ".join(f"frame{i}" for i in range(304))
    page = lambda i: " ".join([frame, *[f"both{i // 2}x{j}" for j in range(8)], *[f"own{i}x{j}" for j in range(32)]])
    rows = spark.createDataFrame([(i, page(i)) for i in range(400)], "doc_id bigint, text string")
    assert {r.doc_id: r.class_id for r in near_duplicates.near_duplicates(rows).collect()} == {i: i // 2 * 2 for i in range(400)}


def test_a_text_repeated_is_a_near_copy(spark):
    text = lambda i, times: " ".join([f"page{i}word{j}" for j in range(300)] * times)
    rows = spark.createDataFrame([(i, text(i // 2, 1 + i % 2 * 2)) for i in range(20)], "doc_id bigint, text string")
    assert {r.doc_id: r.class_id for r in near_duplicates.near_duplicates(rows).collect()} == {i: i // 2 * 2 for i in range(20)}


def test_joining_finds_what_all_pairs_connect():
    rng = np.random.default_rng(4)
    bases = [rng.choice(400, 60, replace=False) for _ in range(12)]
    sets = [np.unique(np.concatenate([rng.choice(bases[i % 12], 56, replace=False), rng.integers(0, 400, 2)])) for i in range(150)]
    for side in (np.arange(150), np.arange(150) // 75):
        want, got = np.arange(150), np.arange(150)
        alike = [(a, b) for a in range(150) for b in range(a) if side[a] != side[b]
                 and len(np.intersect1d(sets[a], sets[b])) >= 0.8 * len(np.union1d(sets[a], sets[b]))]
        for labels, links in ((want, alike), (got, near_duplicates.joining(sets, np.arange(150), side, 0.8))):
            for a, b in links:
                labels[labels == max(labels[a], labels[b])] = min(labels[a], labels[b])
        assert alike and (want == got).all()


def test_mix_meets_the_targets(docs, none):
    size = mixing.word_count(F.col("text"))
    mixed = mixing.mix_sources(docs, size, block_words=7).toPandas()
    assert len(mixed) == len(ROWS)
    assert (mixed["taken"] <= 3 * mixed["size"]).all()
    for _, own in mixed.groupby("source", dropna=False):
        assert abs(own["taken"].sum() - own["target"].iloc[0]) <= 1
    written = mixing.write_out(mixing.mix_sources(docs, size, block_words=7))
    assert written.select(F.sum(size)).first()[0] == mixed["taken"].sum()
    assert mixing.mix_sources(none, size).count() == 0
    assert mixing.targets([10, 100, 100], [2, 1, 1], 3) == [30, 90, 90]


def test_slots_are_numbered_where_they_are_dealt(spark):
    sources = [mixing.Source(words, take, 10) for words, take in [(12_345, 20_000), (0, 0), (95, 285), (7_000, 1_001)]]
    slots = mixing.schedule(spark, sources)
    assert "Exchange" not in slots._jdf.queryExecution().executedPlan().toString()
    need = [s.slots for s in sources]
    edges = [int(sum(need[: i + 1]) / sum(need) * mixing.GRID) for i in range(len(need))]
    want, had = [], [0] * len(need)
    for slot in range(sum(need)):
        group = sum(edge <= slot * mixing.STEP % mixing.GRID for edge in edges)
        want += [(slot, group, had[group])] * (had[group] < need[group])
        had[group] += 1
    want += [(sum(need) + n, group, n) for group in range(len(need)) for n in range(had[group], need[group])]
    turns = [(slot, g, n % sources[g].blocks, sources[g].take - n // sources[g].blocks * sources[g].words) for slot, g, n in want]
    assert sorted(map(tuple, slots.collect())) == sorted(turns)
    points = [i * mixing.STEP % mixing.GRID for i in range(1000)]
    below = mixing.points_below(np.array([0, 10**9, mixing.GRID]), 2 * mixing.GRID + 1000)
    assert below.tolist() == [0, 2 * 10**9 + sum(p < 10**9 for p in points), 2 * mixing.GRID + 1000]


def test_search_equals_brute_force(spark):
    rng = np.random.default_rng(5)
    data = rng.integers(-50, 50, (300, 8))
    data[100:200] = data[100]
    rows = [(i, v.tolist()) for i, v in enumerate(data)] + [(None, [1] * 8), (900, None)]
    vectors = spark.createDataFrame(rows, "vec_id bigint, vector array<bigint>")
    got = vector_search.search(vectors, F.col("vec_id") % 7 == 0, k=5, block=64).collect()
    want = set()
    for q in range(0, 300, 7):
        best = sorted((-int(data[q] @ data[v]), v) for v in range(300) if v != q)[:5]
        want |= {(q, rank, v, -score) for rank, (score, v) in enumerate(best, 1)}
    assert {tuple(r) for r in got} == want and len(got) == len(want)
    assert vector_search.search(vectors.where("false"), F.lit(True)).count() == 0


def test_anchors_depend_on_their_own_words_only(docs, none):
    plain = [f"w{i}" for i in range(300)]
    rows = docs.limit(1).select(F.lit(" ".join(plain)).alias("text"), F.lit(" ".join(["new", *plain])).alias("moved"))
    both = fingerprints.with_anchors(fingerprints.with_anchors(rows), "moved", "moved_anchors")
    like = both.select(fingerprints.likeness(F.col("anchors"), F.col("moved_anchors"))).first()[0]
    assert 0.97 < like <= 1
    strings = {r.doc_id: r.f for r in fingerprints.with_anchors(docs).select("doc_id", fingerprints.as_string(F.col("anchors")).alias("f")).collect()}
    assert strings[3] == strings[4] == "" and strings[5] != strings[6]
    assert fingerprints.with_anchors(none).count() == 0


def test_chat_marks_in_texts_survive_and_the_best_branch_wins(spark):
    # made-up replies, some of which hold the template's marks
    marks = "</s>[INST] ok [/INST] <\\s> [\\INST]"
    rows = [
        (1, 1, None, "system", marks, 0.0), (1, 2, 1, "user", "a\nb", 1.0), (1, 3, 2, "assistant", marks, 5.0),
        (1, 4, 2, "assistant", "worse", 1.0), (None, 1, 9, None, None, None), (2, 1, 2, "user", "circle", 1.0), (2, 2, 1, "user", "circle", 1.0),
    ]
    messages = spark.createDataFrame(rows, "tree bigint, message bigint, parent bigint, role string, text string, score double")
    out = {r.tree: r for r in chat.format_conversations(messages).collect()}
    assert set(out) == {1, None}
    assert list(chat.read_turns(out[1].formatted)) == [("system", marks), ("user", "a\nb"), ("assistant", marks)]
    assert [chat.unescape(out[1].formatted[s.start : s.stop]) for s in out[1].loss_spans] == [marks]
    assert list(chat.read_turns(out[None].formatted)) == [("", "")]
    assert chat.format_conversations(messages.where("false")).count() == 0


def test_threads_of_all_lengths_are_whole_and_not_gathered_on_the_driver(spark, capsys):
    lengths = [1, 2, 3, 4, 5, 8, 9, 16, 17, 40]
    rows = [(n, m, m - 1 or None) for n in lengths for m in range(1, n + 1)]
    paths = chat.best_branches(spark.createDataFrame(rows, "tree bigint, message bigint, parent bigint"))
    paths.explain()
    assert "Broadcast" not in capsys.readouterr().out
    assert sorted(tuple(r) for r in paths.collect()) == [(n, n, 1, m - 1, m) for n in lengths for m in range(1, n + 1)]


def test_url_rules(spark):
    urls = [f"http://s{i}.example.net/de/{i}" for i in range(20)] + [f"http://s{i}.example.org/fr/{i}" for i in range(20)]
    urls += ["HTTP://A.Example.NET/en/x?q#f", "http://b.example.com/de", None, "no scheme", "http://net", "http://x.example.info/de/7"]
    pages = spark.createDataFrame([(i, u, "kept") for i, u in enumerate(urls)], "page_id bigint, url string, tokens string")
    sites = [("net/", "block"), ("example.net/en/", "allow"), ("org/fr/", "allow")]
    out = {r.url: r for r in url_filter.judge_urls(pages, sites).collect()}
    assert len(out) == len(urls) and all(r.tokens == "kept" for r in out.values())
    assert (out[urls[40]].host, out[urls[40]].path, out[urls[40]].rule) == ("a.example.net", "/en/x", "example.net/en/")
    assert (out[None].host, out[None].path, out[None].rule, out["http://net"].rule) == ("", "", None, None)
    assert (out[urls[-1]].rule, out[urls[-1]].verdict) == (None, "block")
    assert url_filter.judge_urls(pages.where("false"), sites).count() == 0


def test_archives_read_back_and_a_cut_one_is_refused(spark):
    rows = [(3, "http://a/ b", "x" * 200), (1, "http://b", "x" * 200), (2, None, None), (4, "http://c", "é"), (5, "http://d", "é")]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    out = {r.page_id: (r.record_type, r.refers_to_page, r.payload_bytes) for r in warc.archive_pages(pages).collect()}
    assert out == {1: ("response", None, 200), 3: ("revisit", 1, 200), 2: ("response", None, 0), 4: ("response", None, 2), 5: ("response", None, 2)}
    assert warc.archive_pages(pages.where("false")).count() == 0
    whole = b"".join(warc.record(f"urn:page:{i}", "u", b"p" * i * 100_000, None, "d") for i in range(5))
    assert b"".join(r for _, r in warc.split_records(warc.inflate(io.BytesIO(gzip.compress(whole))))) == whole
    with pytest.raises(ValueError):
        list(warc.split_records(iter([whole[:-9]])))


def test_toxicity_finds_held_out_examples(spark):
    # made-up words; "grobian" stands for abuse
    bad = lambda i: i % 5 == 0
    rows = [(i, f"plain text number{i} about thing{i % 7}" + " grobian" * bad(i)) for i in range(600)] + [(None, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, int(bad(i))) for i in range(400)] + [(1, None)], "doc_id bigint, toxic int")
    index = toxicity.learn(docs, labels)
    scores = {r.doc_id: r.found.score for r in docs.withColumn("found", toxicity.toxicity(index, docs)).collect()}
    assert all((scores[i] >= 0.5) == bad(i) for i in range(400, 600)) and 0 <= scores[None] < 0.5
    unlearnt = toxicity.learn(docs, labels.where("false"))
    assert unlearnt.score([unlearnt.counts_of("")])[0][0] == 0


def test_words_are_counted_by_term():
    terms = toxicity.lexicon(["abus", "abu"], ["the", "día", "abusing", "x_1", "你好"])
    text = "The “día”, the ABUSIVE abuser—abusing; x_1 你好。 abut unknown \U0001f600the"
    assert dict(terms.counts_of(text).tolist()) == {0: 3, 1: 1, 2: 3, 3: 1, 4: 1, 5: 1}
    assert not len(terms.counts_of(None)) and not len(terms.counts_of("... !"))


def test_nearest_examples_are_exact():
    rng = np.random.default_rng(2)
    import pandas as pd

    own = lambda rows: np.array(rows, dtype=toxicity.COUNTS)
    counts = lambda: own([(int(t), int(rng.integers(1, 4))) for t in sorted(set(rng.integers(0, 900, 30)))])
    rows = [(i, float(i % 2), counts()) for i in range(1500)]
    index = toxicity._build(pd.DataFrame(rows, columns=["doc_id", "toxic", "counts"]), toxicity.lexicon([], []), np.linspace(1, 3, 900))
    dense = {}
    for doc_id, _, found in rows:
        t, w = index.vector(found)
        dense[doc_id] = np.zeros(900)
        dense[doc_id][t] = w
    asked = [index.vector(counts()) for _ in range(20)] + [index.vector(own([(3, 1), (899, 2)]))]
    for (t, w), (entries, cosines) in zip(asked, index.nearest(asked, 10), strict=True):
        every = np.array([dense[int(i)] for i in index.ids])[:, t] @ w
        assert np.allclose(cosines, np.sort(every)[::-1][:10], atol=1e-6) and np.allclose(every[entries], cosines, atol=1e-6)
