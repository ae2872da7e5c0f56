"""The corpus jobs on whole tables: their checksums against plain Python on the same texts."""

import hashlib
import re
import zlib
from collections import defaultdict

import numpy as np
import pytest

from weiscope.llm import queries
from weiscope.llm.tables import read_corpus_table
from weiscope.llm.word_ids import tokenizer_file


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def texts(spark, folder):
    return sorted((r.doc_id, r.text or "") for r in read_corpus_table(spark, folder, "documents").select("doc_id", "text").collect())


def sha256(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def luhn(digits: str) -> bool:
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


PERSONAL = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 16 <= len(digits(m)) <= 19 and luhn(digits(m))),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 8 <= len(digits(m)) <= 15),
}


def test_personal_data(spark, folder, texts):
    expected = []
    for doc, text in texts:
        found = {k: [m.span() for m in re.finditer(p, text) if keep(m[0])] for k, (p, keep) in PERSONAL.items()}
        spans = ",".join(f"{k}:{a}:{b}" for k, own in found.items() for a, b in own)
        expected.append((doc, *map(len, found.values()), sha256(spans.encode())))
    rows = queries.personal_data(spark, folder).collect()
    assert sorted(tuple(r)[:6] for r in rows) == sorted(expected)
    assert all(r.spans.startswith("term") or sha256(r.spans.split(",term:")[0].encode()) == r.base_sha256 for r in rows)


def test_packed_sequences(spark, folder, texts):
    from tokenizers import Tokenizer

    whole, expected = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json")), defaultdict(list)
    for doc, text in texts:
        expected[doc].append(np.array([*whole.encode(text, add_special_tokens=False).ids, 2], "<u4"))
    pieces, filled = defaultdict(list), defaultdict(list)
    for r in queries.packed_sequences(spark, folder).collect():
        pieces[r.doc_id].append(r)
        filled[r.sequence_id].append((r.offset, r.length))
    assert pieces.keys() == expected.keys()
    for doc, (ids, *copies) in expected.items():
        own = sorted(pieces[doc], key=lambda r: r.piece)
        assert sum(r.length for r in own) == len(ids) * (1 + len(copies))
        if not copies:
            assert [r.piece for r in own] == list(range(len(own))) == list(range(-(-len(ids) // 1024)))
            assert all(r.ids_crc32 == zlib.crc32(ids[r.start : r.start + r.length].tobytes()) for r in own)
    for places in map(sorted, filled.values()):
        ends = np.cumsum([length for _, length in places])
        assert [o for o, _ in places] == [0, *ends[:-1]] and ends[-1] <= 1024
    total = sum(length for places in filled.values() for _, length in places)
    assert len(filled) <= 1.05 * total / 1024 + 1


def test_near_copy_groups(spark, folder, texts):
    rows = queries.near_copy_groups(spark, folder).collect()
    assert sorted(r.doc_id for r in rows) == [doc for doc, _ in texts]
    groups = {r.doc_id: r.class_id for r in rows}
    by_text = defaultdict(set)
    for doc, text in texts:
        by_text[text].add(groups[doc])
    assert all(len(own) == 1 for own in by_text.values())


def test_nearest_vectors(spark, folder):
    table = read_corpus_table(spark, folder, "embeddings").collect()
    usable = {r.vec_id: np.array(r.embedding, float) for r in table if r.embedding and None not in r.embedding}
    usable = {i: v for i, v in usable.items() if np.isfinite(v).all() and v.any()}
    ids = np.array(sorted(usable))
    matrix, hits, wanted = np.stack([usable[i] for i in ids]), 0, 0
    found = defaultdict(dict)
    for r in queries.nearest_vectors(spark, folder).collect():
        found[r.query_id][r["rank"]] = r.vec_id
        assert np.isclose(r.score, usable[r.query_id] @ usable[r.vec_id])
    assert sorted(found) == [i for i in ids if i % 20 == 0]
    for query, own in found.items():
        scores = np.where(ids == query, -np.inf, matrix @ usable[query])
        best = ids[np.lexsort((ids, -scores))[:20]]
        hits, wanted = hits + len(set(best) & set(own.values())), wanted + len(best)
        assert sorted(own) == list(range(1, len(own) + 1))
    assert hits >= 0.9 * wanted


def test_even_shards(spark, folder, texts):
    rows = queries.even_shards(spark, folder).collect()
    expected = [(doc, len(t.encode()) + 1, zlib.crc32(t.encode())) for doc, t in texts]
    assert sorted((r.doc_id, r["size"], r.text_crc32) for r in rows) == sorted(expected)
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
    assert set(slots) <= set(range(16)) and all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_refused_by_rules(spark, folder, texts):
    words = [(doc, re.findall(r"[^\x20\x09-\x0D]+", t)) for doc, t in texts]
    rows = queries.refused_by_rules(spark, folder).collect()
    assert sorted((r.doc_id, r.n_words, r.word_chars) for r in rows) == sorted((d, len(w), sum(map(len, w))) for d, w in words)
    for r in rows:
        assert r.base_failed == (r.n_words < 10 or 100 * r.n_repeat_words > 20 * r.n_words)
        assert r.kept == (not r.base_failed and r.rule is None)


def test_quality_scores(spark, folder, texts):
    rows = queries.quality_scores(spark, folder).collect()
    assert sorted((r.doc_id, r.held_out) for r in rows) == [(doc, zlib.crc32(str(doc).encode()) % 4 == 2) for doc, _ in texts]
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.7) for r in rows)


def test_lines_kept_once(spark, folder, texts):
    def key(line: str) -> str:
        return re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\r\x0b\x0c"))

    owners = defaultdict(list)
    for doc, text in texts:
        for k in {key(line) for line in text.split("\n")}:
            owners[k].append(doc)
    expected = []
    for doc, text in texts:
        lines = text.split("\n")
        kept = [x for x in lines if len(key(x)) < 40 or len(owners[key(x)]) < 5 or max(owners[key(x)]) == doc]
        expected.append((doc, len(lines), len(lines) - len(kept), sha256("\n".join(kept).encode())))
    assert sorted(map(tuple, queries.lines_kept_once(spark, folder).collect())) == sorted(expected)


def test_stored_tokens(spark, folder, texts):
    from tokenizers import Tokenizer

    whole, start, expected = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json")), 0, []
    rows = sorted(queries.stored_tokens(spark, folder).collect(), key=lambda r: r.start)
    for doc, text in texts:
        ids = np.array([*whole.encode(text, add_special_tokens=False).ids, 1], "<u4")
        expected.append((doc, len(ids), zlib.crc32(ids.tobytes())))
    assert sorted((r.doc_id, r.n_tokens, r.ids_crc32) for r in rows) == sorted(expected)
    assert [r.doc_id for r in rows] == [doc for doc, _ in texts]
    for r in rows:
        assert r.start == start
        start += r.n_tokens


def test_piece_round_trip(spark, folder, texts):
    from sentencepiece import SentencePieceProcessor

    whole, expected = SentencePieceProcessor(model_file=tokenizer_file("piece_bpe_32k.model")), []
    for doc, text in texts:
        ids = whole.encode(text, add_bos=True, add_eos=True)
        expected.append((doc, len(ids), sha256(np.array(ids, "<u4").tobytes()), sha256(whole.decode(ids).encode())))
    assert sorted(map(tuple, queries.piece_round_trip(spark, folder).collect())) == sorted(expected)


def test_judged_pages(spark, folder):
    pages = {r.page_id: r.url for r in read_corpus_table(spark, folder, "pages").select("page_id", "url").collect()}
    rules = {("com", ""): "allow", ("example.com", "/en/"): "block", ("www.example.com", "/en/"): "allow", ("net", "/es/"): "block", ("net", "/fr/"): "block"}
    for r in queries.judged_pages(spark, folder).collect():
        _, there, rest = (pages[r.page_id] or "").partition("://")
        host, path = re.match(r"([^/?#]*)([^?#]*)", rest if there else "").groups()
        host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
        fits = [(h, p) for h, p in rules if f".{host}".endswith(f".{h}") and path.startswith(p)]
        best = max(fits, key=lambda rule: (len(rule[0]), len(rule[1])), default=None)
        assert (r.host, r.path) == (host, path) and r.verdict in ("allow", "block")
        assert best is None or r.verdict == rules[best]


def test_whitened_vectors(spark, folder):
    rows = queries.whitened_vectors(spark, folder).toPandas()
    assert (rows.groupby("vec_id")["component"].max() == 8).all() and rows["identity_error"].max() <= 1e-4
    assert rows["n"].nunique() == 1 and np.allclose((rows["whitened"] ** 2).groupby(rows["component"]).mean(), 1)


def test_source_differences(spark, folder):
    rows = queries.source_differences(spark, folder).toPandas()
    assert not rows.duplicated(["lang", "source", "part", "rank"]).any()
    pairs = rows[rows["part"] == "pair"]
    values = {(r.lang, r.source, r.item): r.value for r in pairs.itertuples()}
    assert values and all(values[lang, item, source] == v for (lang, source, item), v in values.items())
