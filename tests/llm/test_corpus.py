"""The corpus operators against brute force, exact round trips and held-out accuracy.

All texts are made up for the tests; some are deliberately odd.
"""

import itertools
import re
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from weiscope.llm import line_dedup, near_copies, packing, personal_data, quality_model, quality_rules
from weiscope.llm import resharding, token_files, vector_graph, word_pieces
from weiscope.llm.tables import read_corpus_table, stored
from weiscope.llm.text_stats import COUNTS, text_counts
from weiscope.llm.word_ids import byte_pair_encoder, lowercase_table, sentence_piece_table, tokenizer_file

SHARED = "This line of more than forty characters is found in many documents."
BASE = " ".join(f"word{i}" for i in range(200))
TEXTS = [
    None,
    "",
    " \n\t ",
    "a  b   c\n\n d\r\n",
    " x\x1cy　z ﬁ İΣ ΑΣ é é ▁ ▁▁",
    "don't <|endoftext|> STOP!!! it's... fine, ok.",
    "mail a@b.com_x@c.de or +1 (301) 555-0146, 4111 1111 1111 1111 at 1.2.3.4.5.6.7.8 or 999.1.1.1 😀 x@y.zz",
    BASE,
    BASE,
    BASE.replace("word7 ", "other "),
    BASE + " " + "long " * 5000,
    *[f"Own start {i}.\n{SHARED if i % 2 else '  ' + SHARED.upper()}\n{SHARED}\nOwn end {i * i}." for i in range(6)],
]


@pytest.fixture(scope="module")
def odd_documents(spark):
    rows = [(i, t, "x", i) for i, t in enumerate(TEXTS)] + [(7, BASE, None, 0), (None, "no id", None, None)]
    return stored(spark.createDataFrame(rows, "doc_id long, text string, score string, start long"), "odd")


@pytest.fixture(scope="module")
def nothing(odd_documents):
    return odd_documents.limit(0)


def real(documents):
    return [(r.doc_id, r.text or "") for r in documents.select("doc_id", "text").collect()]


def test_word_tables_give_the_ids_of_whole_texts():
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    texts = [*[t or "" for t in TEXTS], "end*** end&&&. é}} 'İ_ İ. o'** 12%% x|> <|endoftext|>.. end end*** <|end", "ΣΑΣ. ΣΑΣ aΣ\x01b e\u0301\u0085x\x1cy"]
    letters = np.random.default_rng(1).choice(list("aabcdeefghiijklmnooprstuvwxyzÉéß'’0129.,!* \n<|"), size=(300, 200))
    texts += ["".join(row) for row in letters] + ["a" * 30_000, "word" + " " * 200_000 + "word"]
    encoder, lowered = byte_pair_encoder(tokenizer_file("byte_bpe_50k.json")), lowercase_table(tokenizer_file("word_bpe_49k.json"))
    for name, found in (("byte_bpe_50k.json", map(encoder, texts)), ("word_bpe_49k.json", lowered.ids(texts))):
        whole = Tokenizer.from_file(tokenizer_file(name))
        for text, ids in zip(texts, found):
            assert np.frombuffer(ids, "<u4").tolist() == whole.encode(text, add_special_tokens=False).ids, text[:200]
    model = tokenizer_file("piece_bpe_32k.model")
    for text, ids in zip(texts, sentence_piece_table(model).ids(texts)):
        assert np.frombuffer(ids, "<u4").tolist() == SentencePieceProcessor(model_file=model).encode(text), text


def test_token_files_hold_all_ids_in_order(spark, odd_documents, nothing, tmp_path):
    path = tokenizer_file("word_bpe_49k.json")
    token_files.write_token_files(odd_documents, str(tmp_path / "ids"), path, 1)
    rows = token_files.read_token_files(spark, str(tmp_path / "ids")).orderBy("start").collect()
    sums = {r.start: r.ids_crc32 for r in token_files.token_checksums(spark, str(tmp_path / "ids")).collect()}
    assert len(rows) == odd_documents.count() and [r.doc_id for r in rows[1:]] == sorted(r.doc_id for r in rows[1:])
    start = 0
    for r in rows:
        assert r.start == start and r.n_tokens == len(r.ids) and r.ids[-1] == 1
        assert sums[start] == zlib.crc32(np.array(r.ids, "<u4"))
        start += r.n_tokens
    token_files.write_token_files(nothing, str(tmp_path / "none"), path, 1)
    assert token_files.read_token_files(spark, str(tmp_path / "none")).count() == 0


def test_packing_places_every_piece_without_gaps(odd_documents, nothing):
    pieces = packing.document_pieces(odd_documents, tokenizer_file("byte_bpe_50k.json"), 2, 256)
    for share in (packing.SHARE, 4):
        rows = packing.pack(pieces, 256, share=share).collect()
        assert len(rows) == pieces.count()
        places = defaultdict(list)
        for r in rows:
            places[r.sequence_id].append((r.offset, r.length))
        for own in places.values():
            ends = np.cumsum([length for _, length in sorted(own)])
            assert [o for o, _ in sorted(own)] == [0, *ends[:-1]] and ends[-1] <= 256
    assert packing.pack(packing.document_pieces(nothing, tokenizer_file("byte_bpe_50k.json"), 2, 256), 256).count() == 0


def test_best_fit_takes_the_fullest_bin():
    assert sorted(map(sorted, packing.best_fit(np.array([6, 5, 4, 5]), 10))) == [[0, 2], [1, 3]]


def test_pieces_decode_to_what_was_encoded(odd_documents):
    model = tokenizer_file("piece_bpe_32k.model")
    encoded = word_pieces.encode_pieces(odd_documents, model, with_decoded=True)
    rows = encoded.withColumn("text", word_pieces.decode_pieces(F.col("ids"), model))
    assert all(r.text == r.decoded for r in rows.collect())
    from sentencepiece import SentencePieceProcessor

    whole = SentencePieceProcessor(model_file=model)
    expected = sorted(whole.decode(whole.encode(t, add_bos=True, add_eos=True)) for _, t in real(odd_documents))
    assert sorted(r.text for r in rows.collect()) == expected


@pytest.mark.parametrize("indexed", [10**6, 0])
def test_shared_lines_stay_in_the_last_document(odd_documents, nothing, indexed):
    key = lambda line: re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\r\x0b\x0c"))
    found = defaultdict(list)
    for doc, text in real(odd_documents):
        for k in {key(line) for line in text.split("\n")}:
            found[k].append(-1 if doc is None else doc)
    expected = []
    for doc, text in real(odd_documents):
        gone = lambda line: len(key(line)) >= 40 and len(found[key(line)]) >= 5 and max(found[key(line)]) != doc
        expected.append((str(doc), "\n".join(line for line in text.split("\n") if not gone(line))))
    rows = line_dedup.drop_shared_lines(odd_documents, max_probed_lines=indexed)
    assert sorted((str(r.doc_id), r.text) for r in rows.collect()) == sorted(expected)
    assert rows.agg(F.sum("n_dropped")).first()[0] == 10
    assert line_dedup.drop_shared_lines(nothing, max_probed_lines=indexed).count() == 0


def test_near_copies_match_brute_force(spark, sf001, odd_documents, nothing):
    for documents in (odd_documents, read_corpus_table(spark, sf001, "documents").limit(400)):
        documents = stored(documents, "some")
        rows = [(doc, near_copies.shingles(t)) for doc, t in real(documents)]
        links = [sum(_similarity(a, b) >= 0.8 for j, (_, b) in enumerate(rows) if j != i) for i, (_, a) in enumerate(rows)]
        got = near_copies.near_copies(documents).collect()
        assert sorted((str(r.doc_id), r.n_links) for r in got) == sorted((str(d), n) for (d, _), n in zip(rows, links))
    assert near_copies.near_copies(nothing).count() == 0


def _similarity(a, b):
    common = len(np.intersect1d(a, b))
    return 1.0 if len(a) + len(b) == 0 else common / (len(a) + len(b) - common)


def test_personal_data_matches_plain_patterns(spark, odd_documents, nothing):
    none = spark.createDataFrame([], "term string")
    row = personal_data.find_personal_data(odd_documents, none).where("doc_id = 6").first()
    assert [m.value for m in row.email] == ["a@b.com", "_x@c.de", "x@y.zz"]
    assert [m.value for m in row.ip] == ["1.2.3.4", "5.6.7.8"]
    assert [TEXTS[6][m.start : m.end] for m in row.phone] == ["+1 (301) 555-0146"]
    assert [m.value for m in row.card] == ["4111 1111 1111 1111"]
    masked = personal_data.mask_personal_data(odd_documents, spark.createDataFrame([("mail",)], "term string"))
    assert masked.where("doc_id = 6").first().text.startswith("[...] [EMAIL][EMAIL] or [PHONE], [CARD] at [IP].[IP]")
    assert masked.columns == odd_documents.columns and masked.count() == odd_documents.count()
    assert personal_data.find_personal_data(nothing).count() == 0


def test_terms_inside_addresses_do_not_hide_them(spark):
    text = "Acme: john.doe@acme.com, email jo@acme.com or +1 (301) 555-0146 by phone"  # made up for the test
    terms = spark.createDataFrame([("acme",), ("email",), ("phone",)], "term string")
    masked = personal_data.mask_personal_data(spark.createDataFrame([(1, text)], "doc_id long, text string"), terms)
    assert masked.first().text == "[...]: [EMAIL], [...] [EMAIL] or [PHONE] by [...]"


def test_a_word_that_only_goes_with_personal_data_discloses_it(spark):
    texts = [f"write{' soon' * (i % 40)} to reachme u{i}@example.org" if i % 4 == 0 else "plain words" + " soon" * (i % 40) for i in range(400)]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    terms = {r.term: r.kind for r in personal_data.disclosing_terms(documents, min_texts=5).collect()}
    assert terms == {"write": "email", "reachme": "email"}


def test_terms_need_different_texts_but_no_different_lengths(spark):
    names = ["".join("abcdefghij"[int(d)] for d in f"{i:04}") for i in range(60)]
    texts = [f"{n} reachme u{i}@example.org" for i, n in enumerate(names)]  # made up for the test, like the next two
    texts += [f"copied text u{i}@example.org" for i in range(60)] + [f"{n} plain words" for n in names]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert [r.term for r in personal_data.disclosing_terms(documents).collect()] == ["reachme"]


def test_counts_match_their_definition(odd_documents):
    rows = odd_documents.select("text", text_counts(F.col("text")).alias("c")).collect()
    for text, counts in ((r.text or "", r.c) for r in rows):
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(5)} if len(words) < 500 else None
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        expected = [len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines))]
        assert [counts[c] for c in COUNTS[:4]] == expected
        assert repeated is None or counts["n_repeat_words"] == len(repeated)


def test_quality_models_hold_on_unseen_documents(spark, data_root):
    from weiscope.llm.labelled import held_out

    documents, labels = (read_corpus_table(spark, f"{data_root}/sf0.1", t) for t in ("documents", "labels"))
    unseen = documents.join(labels, "doc_id").where(held_out())
    model, rules = quality_model.fit_quality(documents, labels), quality_rules.fit_rules(documents, labels)
    refused = quality_rules.matched_rule(rules, text_counts(F.col("text"))).isNotNull()
    rows = quality_model.with_score(unseen, model).select("quality", "score", refused.alias("refused")).collect()
    assert np.mean([(r.score >= 0.7) == (r.quality == 1) for r in rows]) > 0.97
    assert np.mean([r.refused == (r.quality == 0) for r in rows]) > 0.97


def test_models_work_without_labels(odd_documents, nothing, spark):
    labels = spark.createDataFrame([], "doc_id long, quality int")
    scores = quality_model.with_score(odd_documents, quality_model.fit_quality(odd_documents, labels)).collect()
    assert all(0 <= r.score <= 1 for r in scores) and quality_rules.fit_rules(nothing, labels) == []


def test_cheapest_flow_moves_as_little_as_possible():
    flow = resharding.cheapest_flow([9, 1, 2], [4, 4, 4], 1.0 - np.eye(3))
    assert flow.sum(0).tolist() == [4, 4, 4] and flow.sum(1).tolist() == [9, 1, 2] and np.trace(flow) == 7


def test_shards_are_even_and_slots_gapless(spark, sf001, odd_documents, nothing):
    size = F.coalesce(F.octet_length("text"), F.lit(0)) + 1
    documents = read_corpus_table(spark, sf001, "documents")
    rows = resharding.reshard(documents, F.lit(0), 8, size).select("shard", "slot", size.alias("size")).toPandas()
    totals = rows.groupby("shard")["size"].sum()
    assert len(rows) == documents.count() and len(totals) == 8 and totals.max() - totals.min() < 2_000
    assert all(sorted(s) == list(range(len(s))) for _, s in rows.groupby("shard")["slot"])
    assert resharding.reshard(odd_documents, F.lit(0), 2, size).count() == odd_documents.count()
    assert resharding.reshard(nothing, F.lit(0), 2, size).count() == 0


def test_blocks_larger_than_a_file_are_numbered_in_parts(spark):
    rows = spark.range(3000).select((F.col("id") % 40).alias("doc_id"), F.repeat(F.lit("x"), F.col("id").cast("int")).alias("text"))
    size = F.length("text") + 1
    placed = resharding.reshard(rows, F.lit(0), 3, size, file_bytes=1_000).select("doc_id", "shard", "slot", "text").toPandas()
    assert sorted(placed["text"].str.len()) == list(range(3000))
    assert all(sorted(s) == list(range(len(s))) for _, s in placed.groupby("shard")["slot"])


def test_the_flow_moves_the_fewest_bytes():
    random = np.random.default_rng(4)
    for _ in range(30):
        supply = random.integers(0, 5, 2).tolist()
        capacity = np.bincount(random.integers(0, 3, sum(supply)), minlength=3).tolist()
        cost = random.integers(0, 4, (2, 3)).astype(float)
        first = [f for f in itertools.product(*[range(c + 1) for c in capacity]) if sum(f) == supply[0]]
        least = min((cost[0] * f + cost[1] * (np.array(capacity) - f)).sum() for f in map(np.array, first))
        assert (resharding.cheapest_flow(supply, capacity, cost) * cost).sum() == least


def test_nearest_vectors_reach_the_recall(spark):
    random = np.random.default_rng(3)
    vectors = random.normal(size=(3000, 16))
    vectors[100:200] = vectors[100]  # many copies of one vector
    odd = [(9001, None), (9002, [0.0] * 16), (9003, [float("nan")] * 16), (9004, [None] * 16), (9005, [1.0, 2.0])]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)] + odd, "vec_id long, embedding array<double>")
    rows = vector_graph.nearest(table.where("vec_id % 100 = 0"), table, 10).collect()
    found = defaultdict(list)
    for r in sorted(rows, key=lambda r: r["rank"]):
        found[r.query_id].append(r.vec_id)
    hits = 0
    for query, ids in found.items():
        scores = vectors @ vectors[query]
        scores[query] = -np.inf
        hits += len(set(ids) & set(np.lexsort((np.arange(3000), -scores))[:10].tolist()))
    assert len(found) == 30 and hits >= 0.9 * 300
    assert vector_graph.nearest(table.limit(0), table.limit(0), 10).count() == 0


def test_a_vector_search_looks_at_no_vector_twice():
    read = []

    class Watched(np.ndarray):
        def __getitem__(self, at):
            read.extend(np.ravel(at).tolist())
            return np.asarray(self)[at]

    index = vector_graph.VectorGraph(np.random.default_rng(5).normal(size=(400, 8)))
    index.points = index.points.view(Watched)
    index.search(np.ones((1, 8)))
    assert len(read) == len(set(read)) <= 400


def test_searching_together_finds_what_single_searches_find():
    random = np.random.default_rng(6)
    index = vector_graph.VectorGraph(random.normal(size=(2000, 16)))
    queries, links = random.normal(size=(40, 17)).astype(np.float32), index.levels[-1]
    found, near = index._walk(links, queries, np.zeros((40, 1), dtype=np.int64), 50)
    for query, ids in zip(queries, found):
        scores = index.points @ query
        seen, left = {0}, set()
        while ahead := [i for i in sorted(seen, key=lambda i: -scores[i])[:50] if i not in left]:
            left.add(ahead[0])
            seen.update(i for i in links[ahead[0]].tolist() if i >= 0)
        assert ids.tolist() == sorted(seen, key=lambda i: -scores[i])[:50]
    assert np.isfinite(near).all()


def test_pipeline_keeps_columns_and_packs_what_is_left(spark, sf001):
    documents = read_corpus_table(spark, sf001, "documents")
    docs = documents
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before, docs = docs.count(), stored(stage(spark, docs, sf001), "stage")
        assert docs.columns == documents.columns and 0.5 * before < docs.count() <= before, name
    assert corpus_pipeline.STAGES[-1][1](spark, docs, sf001).select("doc_id").distinct().count() == docs.count()


def test_stages_leave_columns_of_the_documents_alone(spark, sf001):
    own = {"score": F.lit("own"), "n_lines": F.lit(-1), "n_dropped": F.lit(-2)}
    docs = stored(read_corpus_table(spark, sf001, "documents").withColumns(own), "own")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stored(stage(spark, docs, sf001), "stage")
        assert docs.select(*own).distinct().collect() == [("own", -1, -2)], name


def test_a_line_that_near_copies_share_is_kept_once(spark):
    texts = [f"{BASE} end{i}\n{SHARED}" for i in range(5)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for stage in (corpus_pipeline.keep_shared_lines_once, corpus_pipeline.keep_one_of_near_copies):
        docs = stored(stage(spark, docs, ""), "stage")
    assert [r.text for r in docs.collect()] == [texts[4]]


def test_different_texts_stay_whatever_their_ids(spark):
    texts = [" ".join(f"{name}{i}" for i in range(50)) for name in "abcde"]
    rows = [(None, texts[0]), (None, texts[1]), (7, texts[2]), (7, texts[3]), (7, texts[3]), (8, texts[4]), (None, texts[4])]
    docs = stored(spark.createDataFrame(rows, "doc_id long, text string"), "ids")
    kept = corpus_pipeline.keep_one_of_near_copies(spark, docs, "").collect()
    assert sorted((r.text, r.doc_id) for r in kept) == list(zip(texts, [None, None, 7, 7, 8]))


@pytest.mark.parametrize("labels", [[], [(-1, 1)], [(7, 0)], [(7, 0), (8, 1), (9, 1)]])
def test_all_documents_stay_without_labels_to_learn_from(spark, odd_documents, tmp_path, labels):
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.keep_good_documents(spark, odd_documents, str(tmp_path)).count() == odd_documents.count()
