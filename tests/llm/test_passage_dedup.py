"""Removal of repeated passages against a search through all strings, on texts made up for the tests."""

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from emberflow.llm import passage_dedup, repeat_groups


def test_maximal_repeats_equal_a_search_through_all_strings():
    rng = random.Random(5)
    for _ in range(300):
        strings = [bytes(rng.choices(b"abc\0", k=rng.randint(0, 14))) for _ in range(rng.randint(1, 6))]
        owners = [rng.randint(0, 3) for _ in strings]
        found = {}
        for i, s in enumerate(strings):
            for a in range(len(s)):
                for b in range(a + 3, len(s) + 1):
                    found.setdefault(s[a:b], []).append((i, a))
        expected = set()
        for w, places in found.items():
            before = {strings[i][a - 1] if a else (i, a) for i, a in places}
            after = {strings[i][a + len(w)] if a + len(w) < len(strings[i]) else (i, a) for i, a in places}
            if min(len(before), len(after), len({owners[i] for i, _ in places})) > 1:
                expected.add((len(w), tuple(places)))
        ends = np.cumsum([len(s) for s in strings])
        text = np.frombuffer(b"".join(strings), np.uint8)
        length, count, string, offset = repeat_groups.maximal_repeats(
            text, ends - [len(s) for s in strings], ends, 3, np.array(owners)
        )
        members = np.split(np.stack([string, offset], 1), np.cumsum(count)[:-1]) if len(count) else []
        assert {(n, tuple(sorted(map(tuple, m.tolist())))) for n, m in zip(length.tolist(), members, strict=True)} == expected


def removed(docs, least=50):
    docs = [(i, (t or "").encode()) for i, t in docs]
    first = {}
    for i, text in docs:
        for at in range(len(text) - least + 1):
            key = text[at : at + least]
            first[key] = min(first.get(key, (True, 2**63)), (i is not None, i or 0))
    out = []
    for i, text in docs:
        gone = bytearray(len(text))
        for at in range(len(text) - least + 1):
            if first[text[at : at + least]] != (i is not None, i or 0):
                gone[at : at + least] = b"\1" * least
        kept = bytes(c for c, g in zip(text, gone, strict=True) if not g)
        out.append((i, len(text), sum(gone), len(re.findall(b"\1+", bytes(gone))), kept))
    return sorted(out, key=repr)


@pytest.mark.parametrize("slice_bytes", [3000, 4_000_000])
def test_only_the_first_document_keeps_a_passage(spark, monkeypatch, slice_bytes):
    monkeypatch.setattr(passage_dedup, "SLICE_BYTES", slice_bytes)
    rng = random.Random(6)

    def prose(n):
        return "".join(rng.choices("abcdefgé \n", k=n))

    passages = [prose(n) for n in (49, 50, 51, 120, 700)]
    docs = [(i, prose(rng.randint(0, 90)).join(rng.choices(passages, k=rng.randint(1, 4)))) for i in range(40)]
    docs += [(50, None), (51, ""), (52, "a" * 400), (53, "b" + "a" * 300 + "c"), (54, "ab" * 200), (54, "ab" * 90), (None, "ab" * 60),
             (2**60 + 1, passages[4]), (2**60, passages[4]), (60, "\0" * 70), (61, "x" + "\0" * 60)]
    rng.shuffle(docs)
    table = spark.createDataFrame([(*d, 0) for d in docs], "doc_id long, text string, slice int").repartition(3)
    got = passage_dedup.drop_repeated_passages(table).collect()
    assert sorted(((*r[:4], bytes(r[4])) for r in got), key=repr) == removed(docs)
    assert passage_dedup.drop_repeated_passages(table.limit(0)).count() == 0


def test_text_longer_than_a_hashed_stretch(monkeypatch):
    monkeypatch.setattr(passage_dedup, "_PLACE", np.uint64((1 << 9) - 1))
    text = np.random.default_rng(1).integers(97, 100, 3000).astype(np.uint8)
    begins, ends, _ = passage_dedup._pieces(text, np.array([1000, 30, 1970]))
    windows = np.concatenate([np.arange(b, e - 49) for b, e in zip(begins, ends, strict=True)])
    assert windows.tolist() == [*range(951), *range(1030, 2951)]


def test_repeats_are_sought_in_parts_of_a_bucket(spark, monkeypatch):
    # Texts with different passages, each in two documents.
    rng = random.Random(7)
    texts = ["".join(rng.choices("abcdefgh ", k=400)) for _ in range(200)]
    docs = spark.createDataFrame(list(enumerate(texts * 2)), "doc_id bigint, text string").withColumn("text", F.col("text").cast("binary")).coalesce(1)
    # All anchors count as repeated, and one bucket takes them.
    every = F.array(F.struct(F.lit(0).cast("bigint").alias("bucket"), F.lit(b"\xff" * 100_000).alias("bits")))
    sent = passage_dedup._send_pieces(passage_dedup._slices(docs).withColumn("found", every), 1).filter("bucket = 0").collect()
    seen, find = [], passage_dedup.maximal_repeats

    def spy(text, *others):
        seen.append(len(text))
        return find(text, *others)

    monkeypatch.setattr(passage_dedup, "maximal_repeats", spy)
    list(passage_dedup._compare([{c: [r[c] for r in sent] for c in ("slice", "bucket", "parts")}]))
    assert max(seen) < sum(seen) / 8
