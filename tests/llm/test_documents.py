"""Corpus operators against plain rebuilds, on rows made up for the tests (the secrets are no real ones)."""

from __future__ import annotations

import os
import re
from collections import Counter
from zlib import crc32

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from clickrelay.llm import similar_sets
from clickrelay.llm.byte_bpe import SPLIT_PATTERN, read_ranks, tokenized
from clickrelay.llm.components import connected_components
from clickrelay.llm.exact_dedup import drop_exact_duplicates, exact_duplicates
from clickrelay.llm.outliers import quality_outliers
from clickrelay.llm.page_text import extract_text, main_text
from clickrelay.llm.queries import document_sequences, packed_documents
from clickrelay.llm.quality_classifier import fit_quality, quality_score
from clickrelay.llm.repeated_passages import remove_repeated
from clickrelay.llm.secret_scan import SecretRule, find_secrets, redact_secrets, trigram_query
from clickrelay.llm.sequence_packing import best_fit, pack_sequences, token_pieces
from clickrelay.llm.similar_sets import drop_similar_documents, similar_documents
from clickrelay.llm.suffix_array import suffix_array
from clickrelay.llm.toxicity import fit_toxicity, toxicity_score

WORDS = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu nu xi omicron pi rho sigma tau".split()
ODD = [None, "", " \n\t", "é", "  wide space", "日本 語 " * 30, "one two", "One TWO", "x" * 70, "x" * 70, "word " * 400]


def prose(seed: int, count: int) -> str:
    return " ".join(np.random.default_rng(seed).choice(WORDS, count))


@pytest.fixture(scope="module")
def docs(spark):
    base = prose(1, 120)
    texts = [*ODD, base, base, base.replace("alpha", "alpha!", 1), prose(2, 80) + "\n" + base[:200], prose(3, 15), prose(3, 15) + " end",
             "token = abcdef123 " + prose(4, 30), "AKIA" + "Q" * 16 + " " + "0a" * 14]
    return spark.createDataFrame([(i, t, i % 2, "extra") for i, t in enumerate(texts)], "doc_id long, text string, kept int, component_id string")


@pytest.fixture(scope="module")
def nothing(docs):
    return docs.limit(0)


def by_id(df):
    return {r.doc_id: r for r in df.collect()}


def test_exact_duplicates(docs, nothing):
    found, texts = by_id(exact_duplicates(docs)), {r.doc_id: r.text or "" for r in docs.collect()}
    groups = {}
    for i, text in texts.items():
        groups.setdefault(re.sub(r"[\x20\t-\r]+", "", text), []).append((-len(text), i))
    assert {i: (min(g)[1], len(g)) for g in groups.values() for _, i in g} == {i: (r.keep_id, r.group_size) for i, r in found.items()}
    assert drop_exact_duplicates(docs).columns == docs.columns and drop_exact_duplicates(docs).count() == len(groups)
    assert exact_duplicates(nothing).count() == 0


def test_colliding_hashes_do_not_join_texts(docs):
    weak = by_id(exact_duplicates(docs, hash_of=lambda content: F.length(content) % 2))
    assert weak == by_id(exact_duplicates(docs))


def test_trigram_queries():
    assert trigram_query("(?i:Secret|pass)=[a-z]+") == [frozenset({"ass", "pas", "ss="}), frozenset({"cre", "ecr", "et=", "ret", "sec"})]
    assert trigram_query("[0-9]+") == [] and trigram_query("ab|cde") == []


def test_secrets(docs, nothing):
    found = {i: [(s.kind, r.text[s.start:s.end]) for s in r.spans] for i, r in by_id(find_secrets(docs)).items()}
    assert found.pop(17) == [("assign", "token = abcdef123")]
    assert found.pop(18) == [("access", "AKIA" + "Q" * 16), ("hex", "0a" * 14)]
    assert not any(found.values())
    masked = by_id(redact_secrets(docs))
    assert masked[18].text == "[SECRET] [SECRET]" and masked[17].text.startswith("[SECRET] ") and masked[0].text is None
    assert find_secrets(nothing).count() == 0 and find_secrets(docs, (SecretRule("n", "[0-9]+"),)).count() == docs.count()


def test_byte_pair_encoding(docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    known = tiktoken.Encoding("t", pat_str=SPLIT_PATTERN, mergeable_ranks={t: i for i, t in enumerate(read_ranks(path))}, special_tokens={})
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    for i, row in by_id(tokenized(docs, path)).items():
        assert row.ids == known.encode_ordinary(texts[i]) and bytes(row.decoded).decode() == texts[i]


def test_packing(docs, nothing):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = token_pieces(docs, path, length=64)
    rows = pack_sequences(pieces, 64).collect()
    sequences, texts = {}, {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
        texts.setdefault(r.doc_id, []).append((r.piece, r.ids))
    for places in sequences.values():
        ends = [0, *np.cumsum([length for _, length in sorted(places)]).tolist()]
        assert [offset for offset, _ in sorted(places)] == ends[:-1] and ends[-1] <= 64
    known = Tokenizer.from_file(path)
    for r in docs.collect():
        assert sum((ids for _, ids in sorted(texts[r.doc_id])), []) == [*known.encode(r.text or "", add_special_tokens=False).ids, 0]
    assert len(sequences) <= -(-sum(r.length for r in rows) // 64) + 2
    digests = {(r.doc_id, r.piece, r.start, r.length): r.digest for r in token_pieces(docs, path, length=64, digest=lambda ids: int(ids.sum())).collect()}
    assert digests == {(r.doc_id, r.piece, r.start, r.length): sum(r.ids) for r in pieces.collect()}
    assert pack_sequences(token_pieces(nothing, path)).count() == 0


def test_packed_documents_hold_their_tokens(docs):
    twice = docs.union(docs.filter("doc_id = 10"))
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    rows = packed_documents(twice).collect()
    assert all(len(r.ids) == r.length for r in rows)
    assert sorted((r.doc_id, r.piece, r.ids) for r in rows) == sorted((r.doc_id, r.piece, r.ids) for r in token_pieces(twice, path).collect())


def test_digests_of_packed_documents(docs, tmp_path):
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    found = {(r.doc_id, r.piece): r.ids_crc32 for r in document_sequences(docs.sparkSession, str(tmp_path)).collect()}
    assert found == {(r.doc_id, r.piece): crc32(np.array(r.ids, "<u4").tobytes()) for r in packed_documents(docs).collect()}


@given(st.lists(st.integers(1, 20), max_size=60))
def test_best_fit_never_overfills(sizes):
    assert max(Counter(np.repeat(best_fit(np.array(sizes, int), 20), sizes).tolist()).values(), default=0) <= 20


@settings(max_examples=200)
@given(st.lists(st.sampled_from([0, 1, 2, 256]), max_size=50))
def test_suffix_array(text):
    assert suffix_array(np.array(text, np.int16), 60).tolist() == sorted(range(len(text)), key=lambda i: text[i:])


@pytest.mark.parametrize("common", [60_000, 0])
def test_repeated_passages(docs, nothing, common, monkeypatch):
    seen: set[bytes] = set()
    found = by_id(remove_repeated(docs, common))
    for r in sorted(docs.collect()):
        data = (r.text or "").encode()
        strings = [data[i:i + 50] for i in range(len(data) - 49)]
        gone = {j for i, s in enumerate(strings) if s in seen for j in range(i, i + 50)}
        seen.update(strings)
        assert bytes(found[r.doc_id].kept) == bytes(b for i, b in enumerate(data) if i not in gone)
    assert remove_repeated(nothing).count() == 0


@pytest.mark.parametrize("words, percent", [(3, 90), (5, 80), (1, 80)])
def test_similar_documents(docs, nothing, words, percent):
    sets = {}
    for r in docs.collect():
        own = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), r.text or ""))
        sets[r.doc_id] = {tuple(own[i:i + words]) for i in range(max(len(own) - words + 1, min(len(own), 1)))}
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                old, new = sorted((group[a], group[b]), reverse=True)
                group = {i: new if g == old else g for i, g in group.items()}
    found = by_id(similar_documents(docs, words, percent))
    assert {i: (len(s), group[i]) for i, s in sets.items()} == {i: (r.n_shingles, r.component_id) for i, r in found.items()}
    assert drop_similar_documents(docs, words, percent).count() == len(set(group.values()))
    assert similar_documents(nothing).count() == 0


def test_near_copies_do_not_become_pairs(spark, monkeypatch):
    """Hundreds of texts around the limit of similarity: links as by brute force, candidates in proportion to the texts."""
    base = [f"w{i}" for i in range(150)]
    candidates = []
    near = similar_sets._near
    monkeypatch.setattr(similar_sets, "SHORT_LIST", 16)
    monkeypatch.setattr(similar_sets, "_near", lambda pairs, *a: candidates.append(pairs.count()) or near(pairs, *a))
    texts = {}
    for i in range(600):
        random, own = np.random.default_rng(i), list(base)
        for place in random.choice(50, 1 + i % 4, replace=False):
            own[3 * place] = f"new{random.integers(400)}"
        texts[i] = own
    sets = {i: {tuple(t[j:j + 3]) for j in range(len(t) - 2)} for i, t in texts.items()}
    group = {i: i for i in sets}
    for a in sets:
        for b in range(a):
            if group[a] != group[b] and 100 * len(sets[a] & sets[b]) >= 95 * len(sets[a] | sets[b]):
                old, new = sorted((group[a], group[b]), reverse=True)
                group = {i: new if g == old else g for i, g in group.items()}
    assert 100 < len(set(group.values())) < 600
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in texts.items()], "doc_id long, text string")
    assert group == {r.doc_id: r.component_id for r in similar_documents(docs, 3, 95).collect()}
    assert sum(candidates) < 20 * len(texts)


def test_texts_of_common_paragraphs_stay_few_rows(spark, monkeypatch):
    """Different texts from one stock of paragraphs share long lists; the rows kept between steps stay in proportion to the texts."""
    rows, write = [], similar_sets.written
    monkeypatch.setattr(similar_sets, "SHORT_LIST", 16)
    monkeypatch.setattr(similar_sets, "BLOCK_SETS", 20)
    monkeypatch.setattr(similar_sets, "written", lambda *a, **k: rows.append((out := write(*a, **k)).count()) or out)
    texts = []
    for i in range(200):
        chosen = np.random.default_rng(i).choice(40, 10, replace=False)
        texts.append(" ".join(f"p{p}w{w}" for p in chosen for w in range(30)))
    texts += [f"{t} end" for t in texts[:50]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {i: i % 200 for i in range(250)} == {r.doc_id: r.component_id for r in similar_documents(docs, 3, 90).collect()}
    assert sum(rows) < 120 * len(texts)


def test_components_of_a_long_chain(spark):
    edges = spark.range(200).selectExpr("id as a", "id + 1 as b")
    assert {r.component for r in connected_components(edges).collect()} == {0}


@pytest.fixture(scope="module")
def labelled(spark):
    rows = []
    for i in range(900):
        good, toxic = i % 8 != 0, i % 3 == 0
        words = prose(i, 60).split()
        for place in range(5, 60, 8) if toxic else ():
            words[place] = ("zounds", "knave")[place // 8 % 2]
        text = " ".join(words)
        rows.append((i, text if good else re.sub(r"(\w+)", r"\1***", text), int(good), int(toxic), f"s{i % 2}", None))
    return spark.createDataFrame(rows, "doc_id long, text string, quality int, toxic int, source string, lang string")


def test_classifiers_on_held_out_rows(labelled, docs):
    known, held = labelled.filter("doc_id < 700"), labelled.filter("doc_id >= 700")
    for label, score in (("quality", quality_score(*fit_quality(known, known))), ("toxic", toxicity_score(fit_toxicity(known, known)))):
        right = held.filter((score(F.col("text")) >= 0.5).cast("int") == F.col(label)).count()
        assert right >= 190
        assert all(0 <= r.s <= 1 for r in docs.select(score(F.col("text")).alias("s")).collect())
    none = labelled.limit(0)
    assert {r.s for r in docs.select(quality_score(*fit_quality(docs, none))(F.col("text")).alias("s")).collect()} == {0.5}


def test_toxic_words_of_few_labelled_texts(spark):
    # Made-up words: 27 pairs of a known word and a toxic one, each pair in about seven labelled texts.
    pairs = [f"{before} {first}zzz" for before in ("alpha", "delta", "gamma") for first in "cfhjquvwy"]
    rows = [(i, f"{prose(i, 30)} {pairs[i // 3 % 27]} {prose(i + 5000, 30)}" if i % 3 == 0 else prose(i, 62), int(i % 3 == 0)) for i in range(900)]
    texts = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    score = toxicity_score(fit_toxicity(texts, texts.filter("doc_id < 700")))
    found = texts.filter("doc_id >= 700").select("toxic", (score(F.col("text")) >= 0.5).alias("found")).collect()
    assert sum(r.found for r in found if r.toxic) >= 60 and sum(r.found for r in found if not r.toxic) <= 5


def test_outliers(labelled, docs, nothing):
    found = labelled.select("doc_id", "quality").join(quality_outliers(labelled), "doc_id")
    assert found.filter("kept and not base_failed").count() == found.filter("quality = 1 and not base_failed").count()
    plain = docs.withColumns({"lang": F.lit(None).cast("string"), "source": F.lit("s")})
    assert quality_outliers(plain).count() == docs.count() and quality_outliers(plain.limit(0)).count() == 0


def test_page_text(spark):
    page = ("<html><head><title>t</title><script>var a='</p>';</script></head><body><nav><a>Home</a></nav><div class='x7'>Read our terms</div>"
            "<div class=story><h1>T{0} &amp; more</h1><p>Own\n text  {0}<br>here<p>Second {0}</div><footer>end</footer>")
    rows = [(i, f"https://u@Site.example:80/{i}", page.format(i)) for i in range(30)] + [(98, None, None), (99, "bad", "<p>a<b>b</b> &lt;c"), ]
    found = {r.page_id: r.text for r in extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found[3] == "T3 & more\nOwn text 3 here\nSecond 3"
    assert found[98] == "" and found[99] == "ab <c"
    assert main_text("<article>Kept<section class='comments'>Not</section></article><div>Beside</div>", frozenset()) == "Kept"


@pytest.mark.parametrize("html, text", [
    ("<div class='site has-sidebar'><article>Kept</article><div class='sidebar'><article>Teaser</article></div></div>", "Kept"),
    ("<div class='page-menu'><nav>Home</nav><main>Kept</main></div>", "Kept"),
    ("<form><nav>Home</nav><p>Kept</p></form>", "Kept"),
    ("<article><div class='post-header'><h1>Title</h1></div><section id='related-work'>Kept</section><div class='ad'>Buy</div></article>", "Title\nKept"),
    ("<div class='sidebar'>Beside</div><form>Search</form><p>Kept</p>", "Kept"),
])
def test_names_of_parts_do_not_hide_the_article(html, text):
    assert main_text(html, frozenset()) == text
