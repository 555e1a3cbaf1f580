"""The training-data operators against plain restatements, on small rows made up for these tests."""

import collections
import contextlib
import hashlib
import io
import os
import re

import numpy as np
import pytest
from tokenizers import Tokenizer

from emberflow.llm import (
    bpe_table, bpe_words, gram_table, id_coder, language_id, line_dedup, minhash, ppm, prefix_hash, quality_rules, source_mix,
    token_files, vector_join,
)

# Odd texts: none, empty, white space only, special tokens, other scripts, repeated ids, very long words.
ROWS = [
    (1, "a  b   c\n\n d  "), (2, None), (3, ""), (4, "foo <|endoftext|> bar<|endoftext|>"),
    (5, "naïve café  x   y\x1c z don't I'LL ²³ ½ 12ab34"), (6, "日本語 テスト\n 　 ok   x"),
    (None, "a shared line here\nno id"), (7, "x" * 5000), (7, "A SHARED line here \nx"), (8, " \t "),
    (2**60 + 1, "a shared line here\nmine\na shared line here"), (9, "é Σας İ ß's ’s <|startoftext|>a"),
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(*r, "x") for r in ROWS], "doc_id long, text string, slice string")


def in_order():
    return sorted(((i, t or "") for i, t in ROWS), key=lambda r: (r[0] is not None, r[0] or 0, r[1]))


def vocabulary(name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    return path, Tokenizer.from_file(path)


@pytest.mark.parametrize("ids", [
    [], [5], [7] * 5000, list(range(3000)) * 3, np.random.default_rng(1).integers(0, 65536, 70_001),
    np.random.default_rng(2).zipf(1.3, 50_000) % 49_000,
])
def test_coded_blocks_round_trip(ids):
    ids = np.array(ids, np.uint16)
    assert (id_coder.decode_block(id_coder.encode_block(ids)) == ids).all()


def test_damaged_block_is_refused():
    block = bytearray(id_coder.encode_block(np.arange(2000) % 97))
    block[-1] ^= 1
    with pytest.raises(ValueError, match="damaged"):
        id_coder.decode_block(bytes(block))


def test_token_files_hold_the_tokenizers_ids(spark, docs, scratch_dir):
    path, tokenizer = vocabulary("word_bpe_49k.json")
    token_files.write_token_files(docs, f"{scratch_dir}/tokens", path, 2)
    got = token_files.read_token_files(spark, f"{scratch_dir}/tokens").orderBy("start").collect()
    start = 0
    for row, (doc_id, text) in zip(got, in_order(), strict=True):
        ids = [*tokenizer.encode(text, add_special_tokens=False).ids, 2]
        assert (row.doc_id, row.start, np.frombuffer(row.ids, "<u4").tolist()) == (doc_id, start, ids)
        start += len(ids)


def test_word_table_encodes_and_decodes_like_the_tokenizer(docs):
    path, tokenizer = vocabulary("byte_bpe_50k.json")
    got = bpe_table.decode_ids(bpe_table.encode_texts(docs, path), path).collect()
    expected = [(str(i), np.array(tokenizer.encode(t, add_special_tokens=False).ids, "<u4").tobytes(), t) for i, t in in_order()]
    assert sorted((str(r.doc_id), bytes(r.ids), r.decoded) for r in got) == sorted(expected)
    at_once = bpe_table.encode_texts(docs, path, with_decoded=True)
    assert sorted((str(r.doc_id), bytes(r.ids), r.decoded) for r in at_once.collect()) == sorted(expected)
    assert bpe_table.encode_texts(docs.limit(0), path).count() == 0


class KnowsNothing:
    def encode_batch_fast(self, texts, add_special_tokens):
        assert not texts
        return []


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_later_tasks_know_encoded_words(monkeypatch, name):
    path, tokenizer = vocabulary(name)
    words = [*{w for _, t in in_order() for w in bpe_table._WORDS.findall(t)}, *(f" word{i}," for i in range(2500)), "", "\x00", "e\u0301"]
    encoder = bpe_words.shared_encoder(path)
    expected = [np.array(tokenizer.encode(w, add_special_tokens=False).ids, "<u2").tobytes() for w in words]
    assert encoder.encode(words) == expected
    monkeypatch.setattr(encoder, "tokenizer", KnowsNothing())
    assert bpe_words.shared_encoder(path).encode(words) == expected


def test_prefix_hashes_compare_spans():
    one, two = prefix_hash.PrefixHashes("abcabcabd"), prefix_hash.PrefixHashes("xabcabX")
    assert one.span(0, 3) == one.span(3, 3) != one.span(6, 3)
    assert one.common_extension(0, two, 1) == 5
    assert one.common_extension(0, one, 0) == 9


def test_half_edits_have_the_edited_texts_fingerprints(docs):
    rows, expected = in_order(), []
    for k, (doc_id, text) in enumerate(rows):
        half = len(text) // 2
        edited = text[: len(text) - half] + rows[(k + 1) % len(rows)][1][:half]
        expected.append((str(doc_id), len(text), hashlib.sha256(edited.encode()).hexdigest(),
                         prefix_hash.fingerprint(text), prefix_hash.fingerprint(edited)))
    got = prefix_hash.compare_half_edits(docs).collect()
    assert sorted((str(r[0]), *r[1:5]) for r in got) == sorted(expected)
    assert all(0 <= r.near_edited <= 1 and 0 <= r.near_next <= 1 for r in got)


def test_shared_lines_stay_in_the_first_document_only(docs):
    got = {(r.doc_id, r.text, r.n_lines, r.n_dropped) for r in line_dedup.drop_repeated_lines(docs).collect()}
    assert (None, "a shared line here\nno id", 2, 0) in got
    assert (7, "x", 2, 1) in got
    assert (2**60 + 1, "mine", 3, 2) in got
    assert (2, None, 1, 0) in got
    assert sum(r[3] for r in got) == 3


def test_line_kept_bitmap_over_many_lines(spark):
    text = "\n".join(f"line number {i}" for i in range(30))
    got = line_dedup.drop_repeated_lines(spark.createDataFrame([(1, "line number 3\nline number 9"), (2, text)], "doc_id long, text string"))
    kept = {r.doc_id: r.text for r in got.collect()}
    assert kept[2].split("\n") == [x for x in text.split("\n") if x not in ("line number 3", "line number 9")]


def few_edits(rng):
    base = [list(map(str, rng.integers(0, 500, 60))) for _ in range(4)]
    for k in range(60):
        words = list(base[k % 4])
        for at in rng.integers(0, 60, k % 3):
            words[at] = "edited"
        yield " ".join(words)


def copies_of_one_text(rng):
    """Most copies differ too much to be linked; some share their edits with others, and so are."""
    base = list(map(str, rng.integers(0, 500, 120)))
    variants = [[(at, f"v{v}-{at}") for at in rng.integers(0, 120, 5 + v)] for v in range(8)]
    for k in range(240):
        words = list(base)
        edits = variants[k % 8] if k % 3 == 0 else []
        for at, word in [*edits, *((at, f"own{k}-{at}") for at in rng.integers(0, 120, k % (3 if edits else 11)))]:
            words[at] = word
        yield " ".join(words)


@pytest.mark.parametrize("make, crowded", [(few_edits, 64), (few_edits, 2), (copies_of_one_text, 64), (copies_of_one_text, 2)])
def test_near_duplicates_equal_brute_force(spark, monkeypatch, make, crowded):
    monkeypatch.setattr(minhash, "CROWDED", crowded)
    texts = [*make(np.random.default_rng(3)), "", None, "one two", "ONE  two"]
    got = {r.doc_id: r for r in minhash.near_duplicate_groups(
        spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), words=4).collect()}
    sets = []
    for text in texts:
        words = (text or "").lower().split()
        sets.append({tuple(words[i : i + 4]) for i in range(max(1, len(words) - 3))} if words else set())
    links = [(a, b) for b, y in enumerate(sets) for a, x in enumerate(sets[:b]) if x and y and 100 * len(x & y) >= 80 * len(x | y)]
    group = list(range(len(texts)))
    for _ in texts:
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
    assert [(got[i].n_shingles, got[i].component_id, got[i].kept) for i in range(len(texts))] == [
        (len(s), g, g == i) for i, (s, g) in enumerate(zip(sets, group, strict=True))]


def test_near_duplicates_make_full_sets_once(spark, monkeypatch):
    written, write = [], minhash.materialize
    monkeypatch.setattr(minhash, "materialize", lambda rows, name: written.append(name) or write(rows, name))
    monkeypatch.setattr(minhash, "CROWDED", 2)
    texts = list(enumerate(copies_of_one_text(np.random.default_rng(3))))
    minhash.near_duplicate_groups(spark.createDataFrame(texts, "doc_id long, text string"), words=4)
    assert written.count("stars") == written.count("shingles") == 1


def test_star_candidates_connect_all_linked_documents(spark):
    """Without the leaders' pass before it: every link found by comparing all pairs lies within one group."""
    texts = list(copies_of_one_text(np.random.default_rng(5)))
    known = minhash._WordHashes()
    sets = [minhash.shingle_set(t.encode(), 4, known) for t in texts]
    stars = spark.createDataFrame([(0, i, i) for i in range(len(texts))], "hub long, doc_id long, component long")
    table = spark.createDataFrame([(i, bytearray(s.tobytes())) for i, s in enumerate(sets)], "doc_id long, shingles binary")
    pairs = {(r.a, r.b) for r in minhash.star_candidates(stars, table, 80).collect()}

    def alike(a, b):
        both = len(np.intersect1d(sets[a], sets[b]))
        return 100 * both >= 80 * (len(sets[a]) + len(sets[b]) - both)

    def groups(links):
        group = list(range(len(texts)))
        for a, b in links:
            old, new = max(group[a], group[b]), min(group[a], group[b])
            group = [new if g == old else g for g in group]
        return group

    every = [(a, b) for b in range(len(texts)) for a in range(b) if alike(a, b)]
    assert groups(p for p in pairs if alike(*p)) == groups(every)
    assert len(pairs) < len(texts) * (len(texts) - 1) / 8


def test_every_bin_of_a_sketch_is_filled():
    table = minhash.sketches([np.arange(1, dtype=np.uint64), np.arange(900, dtype=np.uint64)], 160)
    assert (table != np.uint64(2**64 - 1)).all()


def test_similar_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(80, 8))
    vectors[40:] = vectors[:40] + rng.normal(size=(40, 8)) * 0.25
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [
        (100, None), (101, [0.0] * 8), (102, [float("nan")] * 8), (103, [None] * 8), (104, vectors[0].tolist())]
    got = {r.vec_id: r for r in vector_join.similar_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    unit = np.vstack([vectors, vectors[:1]])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.95).sum(axis=1) - 1
    assert [got[i].n_links for i in [*range(80), 104]] == links.tolist()
    assert got[104].component_id == 0 and not got[104].kept
    assert all(got[i].n_links == 0 and got[i].component_id == i for i in range(100, 104))


def test_mix_meets_targets_and_repeats_itself(spark):
    rows = [(i, "w " * (1 + i % 7), ("a", "b", None)[i % 3]) for i in range(600)] + [(600, None, "a"), (601, "", "c")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    first, second = (
        sorted(map(tuple, source_mix.copies_by_document(source_mix.document_sizes(docs), [3, 1, 2], 1.5).collect()), key=str)
        for _ in range(2)
    )
    assert first == second and len(first) == 602
    taken, target = collections.Counter(), {}
    for _, _, source, size, _, wanted, copies in first:
        assert 0 <= copies <= 2
        taken[source] += size * copies
        target[source] = wanted
    assert sum(target.values()) == pytest.approx(1.5 * sum(r[3] for r in first))
    assert all(abs(taken[s] - target[s]) <= 7 for s in target)


def test_ppm_probabilities_sum_to_one(spark):
    counts = collections.Counter()
    for _, pieces in ppm._pieces([b"the cat sat on the mat and the cat ran\n"]):
        counts.update(ppm._grams(pieces)[0].tolist())
    asked = {c: [int.from_bytes(c + bytes([b]), "big") for b in range(256)] for c in (bytes(5), b"e cat", b"zz th", b"zzzzz")}
    rows = [(g, counts[g]) for g in {*counts, *sum(asked.values(), [])}]
    got = dict(map(tuple, ppm.log10_probabilities(spark.createDataFrame(rows, "gram long, n long")).collect()))
    for grams in asked.values():
        assert sum(10 ** got[g] for g in grams) == pytest.approx(1)


def test_ppm_keeps_continuations_seen_once(spark):
    # Random letters made up for this test: over a million different runs of four to six.
    letters = np.random.default_rng(6).choice(list(b"abcdefghijklmnopqrstuvwxyz0123456789"), (40, 12_000)).astype(np.uint8)
    texts = [row.tobytes() for row in letters]
    rows = spark.createDataFrame([(i, t.decode()) for i, t in enumerate(texts)], "doc_id long, text string")
    runs, contexts = collections.Counter(), collections.Counter()
    padded = [bytes(5) + t + b"\n" for t in texts]
    for t in padded:
        runs.update(t[i : i + 6] for i in range(len(t) - 5))
        contexts.update(t[i : i + 5] for i in range(len(t) - 5))
    got = {r.doc_id: r.score for r in ppm.score_texts(rows, rows["doc_id"] >= 0).collect()}
    for i, t in enumerate(padded):
        # All runs are known, so none escapes to a shorter context.
        expected = sum(np.log10((runs[t[k : k + 6]] - 0.5) / contexts[t[k : k + 5]]) for k in range(len(t) - 5))
        assert got[i] == pytest.approx(expected)


def test_scores_of_null_and_seen_texts(spark):
    docs = spark.createDataFrame([(1, "the cat the cat"), (2, None), (3, "qqq zzz"), (4, "The  cat")], "doc_id long, text string")
    got = {r.doc_id: r for r in ppm.score_texts(docs, docs["doc_id"] == 1).collect()}
    assert [(got[i].n_tokens, got[i].n_known, got[i].train_tokens) for i in (1, 2, 3, 4)] == [(5, 5, 5), (1, 1, 5), (3, 1, 5), (3, 3, 5)]
    assert got[4].score > got[3].score


def test_word_counts_travel_packed(spark, monkeypatch):
    # Words made up for this test; each of three slices has a thousand of its own and a thousand that all share.
    texts = [" ".join([*(f"own{i}x{k}" for k in range(1000)), *(f"shared{k}" for k in range(1000))]) for i in range(3)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3, "doc_id")
    written = {}

    def spy(rows, name, put=ppm.materialize):
        written[name] = put(rows, name)
        return written[name]

    monkeypatch.setattr(ppm, "materialize", spy)
    got = {r.doc_id: r for r in ppm.score_texts(docs, docs["doc_id"] < 2).collect()}
    counts = collections.Counter(w for t in texts[:2] for w in [*t.split(), "\n"])
    unit = np.log10(counts.total() + 0.1 * (len(counts) + 1))
    for i, text in enumerate(texts):
        assert got[i].base_score == pytest.approx(sum(np.log10(counts[w] + 0.1) - unit for w in [*text.split(), "\n"]))
        assert (got[i].n_known, got[i].train_tokens) == (2001 if i < 2 else 1001, 4002)
    # A row for each slice and bucket, not for each of the 6,000 words.
    assert written["word-counts"].count() < 100


def test_languages_are_told_apart(spark):
    rows = [(i, t, x) for i, (t, x) in enumerate([("the house and the tree", "en"), ("das haus und der baum", "de")] * 10)]
    docs = spark.createDataFrame([*rows, (90, None, "en"), (91, "12 !", None), (92, "und das", None)], "doc_id long, text string, lang string")
    got = {r.doc_id: r for r in language_id.identify(docs, language_id.train(docs)).collect()}
    assert [got[i].lang_pred for i in (0, 1, 90, 91, 92)] == ["en", "de", "und", "und", "de"]
    assert {r.lang_pred for r in language_id.identify(docs, language_id.train(docs.limit(0))).collect()} == {"und"}


def test_languages_keep_trigrams_that_tasks_do_not_hold(spark):
    rows = [("the house and the tree", "en"), ("das haus und der baum", "de"), ("今日は良い天気です", "ja"), ("今天天气很好", "zh")] * 5
    asked = [("tree house", None), ("天气", None), ("天気です", None), ("und 天", None), (None, None), ("Ω", None)]
    docs = spark.createDataFrame([(i, *r) for i, r in enumerate(rows + asked)], "doc_id long, text string, lang string")
    whole, split = (
        sorted(map(tuple, language_id.identify(docs, language_id.train(docs, most_grams=most)).collect())) for most in (1 << 20, 10)
    )
    assert [r[3] for r in split[:4]] == ["en", "de", "ja", "zh"]
    for x, y in zip(whole, split, strict=True):
        assert x[:4] == y[:4] and x[4] == pytest.approx(y[4]) and x[5] == y[5]


def test_quality_rules_learn_shouting(spark):
    rows = [(i, "Some plain words in a row." if i % 2 else "BUY!! NOW!! BUY!!", i % 2) for i in range(60)] + [(99, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    scores = {r.doc_id: r.quality_score for r in quality_rules.train(docs, docs).score(docs).collect()}
    assert scores[1] > 0.7 > 0.3 > scores[0] and 0 <= scores[99] <= 1
    assert quality_rules.train(docs, docs.limit(0)).bias == 0


def test_gram_table_finds_what_it_holds():
    keys = np.random.default_rng(5).integers(0, 2**63, 5000).astype(np.uint64)
    table = gram_table.GramTable(keys)
    assert (table.find(keys) == np.arange(5000)).all() and (table.find(keys + np.uint64(1)) == -1).all()


def test_columns_that_operators_use_themselves_pass_through(spark):
    rows = spark.sql("select 1L doc_id, 'some plain words' text, 'en' lang, 's' source, 1 _keep, 2 _times, 3 _guess, 4 _stats")
    models = language_id.train(rows)
    for done in (
        line_dedup.drop_repeated_lines(rows), source_mix.mix_sources(rows, [1.0], 1.0), language_id.identify(rows, models),
        quality_rules.RuleEnsemble(0.0, {}).score(rows),
    ):
        assert done.select("_keep", "_times", "_guess", "_stats").collect() == [(1, 2, 3, 4)]


def test_numbers_beyond_digits_are_no_letters(spark):
    rows = spark.createDataFrame([("12 ½ ²", "en"), ("plain words", "en"), ("x²", "en")], "text string, lang string")
    got = {r.text: r.lang_pred for r in language_id.identify(rows, language_id.train(rows)).collect()}
    assert got == {"12 ½ ²": "und", "plain words": "en", "x²": "en"}


def test_vectors_without_a_direction_link_with_nothing(spark):
    rows = spark.createDataFrame([(1, None), (2, [0.0, 0.0]), (3, [float("nan"), 1.0])], "vec_id long, embedding array<double>")
    for vectors in (rows, rows.limit(0)):
        got = sorted(map(tuple, vector_join.similar_vectors(vectors).collect()))
        assert got == [(r.vec_id, 0, r.vec_id, True) for r in vectors.collect()]


def test_vectors_in_several_cells_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vector_join, "BLOCK", 32)
    rng = np.random.default_rng(8)
    centres = rng.normal(size=(60, 8))
    vectors = centres[rng.integers(0, 60, 360)] + rng.normal(size=(360, 8)) * 0.12
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.95
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    got = {r.vec_id: r for r in vector_join.similar_vectors(table).collect()}
    least = np.arange(360)
    while (spread := np.where(linked, least, 360).min(axis=1)).tolist() != least.tolist():
        least = spread
    assert [got[i].n_links for i in range(360)] == (linked.sum(axis=1) - 1).tolist()
    assert [got[i].component_id for i in range(360)] == least.tolist()


def test_mixing_sources_moves_texts_once(spark):
    rows = [(None, "a b", "x"), (None, None, "x"), (1, "a b", None), (1, "a b", None), (1, "c", "x")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        mixed = source_mix.mix_sources(docs, [1.0], 2.0)
        plan = io.StringIO()
        with contextlib.redirect_stdout(plan):
            mixed.explain("formatted")
        found = collections.Counter(map(tuple, mixed.collect()))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    moved = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", plan.getvalue())
    # Rows that lose their copies carry their text as the first one of its group.
    assert sum("text#" in columns or "first#" in columns for columns in moved) == 1
    # Rows without words count nothing and are rounded by themselves.
    assert {row: n for row, n in found.items() if row[1]} == {(None, "a b", "x"): 2, (1, "a b", None): 4, (1, "c", "x"): 2}
