"""The operators over whole tables, and the stages of the pipeline, against plain restatements.

All texts are made up for these tests.
"""

import collections
import hashlib
import math
import re
import zlib

import numpy as np
import pytest

import corpus_pipeline
from emberflow.llm import queries

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = {
    "en": "the house and garden were quiet when she walked home through that little town with other people".split(),
    "de": "das haus und der garten waren still als sie durch die kleine stadt nach hause ging mit anderen leuten".split(),
}
SHARED = ["A line that many share", "  a LINE that many share\t", "another common line here", "short"]


def made_up_rows():
    rng = np.random.default_rng(11)
    rows = []
    for i in range(240):
        lang = ("en", "de")[i % 2]
        lines = [" ".join(rng.choice(WORDS[lang], rng.integers(3, 12))) for _ in range(rng.integers(1, 6))]
        if i % 5 == 0:
            lines.insert(int(rng.integers(0, len(lines) + 1)), SHARED[int(rng.integers(0, 4))])
        text = "\n".join(lines)
        rows.append((i * 3, text, None if i % 17 == 0 else lang, ("web", "books", None, "code")[i % 7 % 4], len(text)))
    odd = [None, "", " \t\n", "12 345 !", "\n\n", "x" * 3000, rows[7][1], rows[7][1]]
    return rows + [(1000 + i, t, None, "odd", len(t or "")) for i, t in enumerate(odd)]


ROWS = made_up_rows()


def remainder(doc_id, divisor):
    return zlib.crc32(str(doc_id).encode()) % divisor


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def without_shared_lines(rows):
    """doc_id -> (lines, dropped lines, remaining text)."""
    def key(line):
        return re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\x0b\f\r"))

    first = {}
    for doc_id, text, *_ in sorted(rows, key=lambda r: r[0]):
        for line in (text or "").split("\n"):
            first.setdefault(key(line), doc_id)
    out = {}
    for doc_id, text, *_ in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 10 or first[key(x)] == doc_id]
        out[doc_id] = len(lines), len(lines) - len(kept), "\n".join(kept)
    return out


@pytest.fixture(scope="module")
def tables(spark, scratch_dir):
    folder = f"{scratch_dir}/made-up-corpus"
    spark.createDataFrame(ROWS, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    labels = [(r[0], int(r[4] > 120), 0) for r in ROWS[:200]]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


def test_repeated_lines(spark, tables):
    got = {r.doc_id: (r.n_lines, r.n_dropped, r.kept_sha256) for r in queries.repeated_line_removal(spark, tables).collect()}
    assert got == {i: (n, d, digest(t)) for i, (n, d, t) in without_shared_lines(ROWS).items()}
    assert sum(d for _, d, _ in got.values()) > 20


def test_source_targets(spark, tables):
    """Weights in order of the sources' names, null last; what a source cannot take goes to the others."""
    sizes = collections.Counter()
    for r in ROWS:
        sizes[r[3]] += len(words_of(r[1]))
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (3, 1, 2)[i % 3] for i, s in enumerate(order)}
    full, open_ = {}, set(order)
    while True:
        left = 1.5 * sum(sizes.values()) - sum(full.values())
        shares = {s: left * weight[s] / sum(weight[x] for x in open_) for s in open_}
        above = {s for s in open_ if shares[s] > 2 * sizes[s]}
        if not above:
            break
        full |= {s: 2.0 * sizes[s] for s in above}
        open_ -= above
    got = queries.mixed_sources(spark, tables).collect()
    source, taken = {r[0]: r[3] for r in ROWS}, collections.Counter()
    assert sorted(r.doc_id for r in got) == sorted(source)
    for r in got:
        assert r.target == pytest.approx((full | shares)[source[r.doc_id]]) and r.source_size == sizes[source[r.doc_id]]
        assert r.taken in (0, r.size, 2 * r.size)
        taken[source[r.doc_id]] += r.taken
    largest = max(len(words_of(r[1])) for r in ROWS)
    assert all(abs(taken[s] - t) <= largest for s, t in (full | shares).items())


def test_text_scores(spark, tables):
    counts = collections.Counter()
    lower = {r[0]: [*words_of((r[1] or "").lower()), None] for r in ROWS}
    for doc_id, tokens in lower.items():
        if remainder(doc_id, 10):
            counts.update(tokens)
    total = sum(counts.values())
    got = queries.text_log_probabilities(spark, tables).collect()
    assert sorted(r.doc_id for r in got) == sorted(lower)
    for r in got:
        tokens = lower[r.doc_id]
        base = sum(math.log10((counts[t] + 0.1) / (total + 0.1 * (len(counts) + 1))) for t in tokens)
        assert r.base_score == pytest.approx(base)
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (
            remainder(r.doc_id, 10) == 0, len(tokens), sum(t in counts for t in tokens), total)
    # Held-out sentences are far likelier under a model of whole contexts than word by word.
    prose = [r for r in got if r.held_out and r.doc_id < 1000]
    assert prose and sum(r.score for r in prose) > sum(r.base_score for r in prose)


def test_held_out_languages(spark, tables):
    got = {r.doc_id: r for r in queries.document_languages(spark, tables).collect()}
    assert len(got) == len(ROWS)
    assert all(r.held_out == (remainder(i, 4) == 2) and 0 <= r.score <= 1 for i, r in got.items())
    asked = [r for r in ROWS if r[2] and got[r[0]].held_out]
    assert len(asked) > 20 and all(got[r[0]].lang_pred == r[2] for r in asked)
    assert [got[i].lang_pred for i in range(1000, 1005)] == ["und"] * 5


def test_held_out_quality(spark, tables):
    """Long documents are labelled as good ones here, which the rules have to find out."""
    got = {r.doc_id: r for r in queries.document_quality(spark, tables).collect()}
    assert len(got) == len(ROWS)
    assert all(r.held_out == (remainder(i, 4) == 2) and r.predicted == (r.score >= 0.7) and 0 <= r.score <= 1 for i, r in got.items())
    good, bad = ([got[r[0]].score for r in ROWS[:240] if got[r[0]].held_out and (r[4] > 120) == wanted] for wanted in (True, False))
    assert np.mean([x > y for x in good for y in bad]) > 0.9


def test_pipeline_stages(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    by_id = {r[0]: r for r in ROWS}
    known = {r.doc_id for r in corpus_pipeline.keep_known_languages(spark, docs, tables).collect()}
    assert known >= {r[0] for r in ROWS[:240]} and not known & set(range(1000, 1005))

    lines = {r.doc_id: r for r in corpus_pipeline.drop_shared_lines(spark, docs, tables).collect()}
    for doc_id, (_, _, text) in without_shared_lines(ROWS).items():
        assert (lines[doc_id].text or "") == text and lines[doc_id].n_chars in (len(text), None)

    single = corpus_pipeline.keep_one_of_near_duplicates(spark, docs, tables)
    assert single.columns == docs.columns
    left = {r.doc_id for r in single.collect()}
    assert not left & {1006, 1007} and ROWS[7][0] in left and left >= set(range(1000, 1005))

    mixed = corpus_pipeline.mix_sources(spark, docs, tables)
    taken = {r.doc_id: r.taken for r in queries.mixed_sources(spark, tables).collect()}
    copies = collections.Counter(r.doc_id for r in mixed.collect())
    assert mixed.columns == docs.columns
    assert all(copies[i] * len(words_of(by_id[i][1])) == n for i, n in taken.items())

    encoded = corpus_pipeline.encode_tokens(spark, docs, tables).collect()
    assert {r.doc_id: r.decoded for r in encoded} == {r[0]: r[1] or "" for r in ROWS}
    assert all(len(r.ids) == 4 * r.n_tokens for r in encoded)


def test_stages_of_an_empty_table(spark, tables):
    docs = spark.createDataFrame([], SCHEMA)
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, tables).count() == 0, name


def test_near_duplicates_with_repeated_ids(spark):
    one, two = "a b c d e f g h", "nothing like the other text at all"
    rows = [(3, one), (7, one), (7, two), (7, two), (8, two + " x y z"), (9, None), (9, ""), (None, one), (None, one), (10, two)]
    docs = spark.createDataFrame([(*r, None, None, None) for r in rows], SCHEMA)
    got = corpus_pipeline.keep_one_of_near_duplicates(spark, docs, "").collect()
    assert collections.Counter((r.doc_id, r.text) for r in got) == collections.Counter(
        [(3, one), (7, two), (8, two + " x y z"), (9, None), (9, ""), (None, one), (None, one)])
