"""The corpus operators against brute-force versions, on small documents made up for these tests."""

from __future__ import annotations

import hashlib
import itertools
import math
import os
import random
import re
import time
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest

import corpus_pipeline
from carepulse.llm import (
    common,
    components,
    exact_copies,
    line_quality,
    lm_scoring,
    mixing,
    packing,
    personal_data,
    repeated_lines,
    sharding,
    similar_texts,
    toxicity,
)

# Columns beside doc_id, text and source clash with names that the operators use inside.
SCHEMA = "doc_id long, text string, source string, row long, size string, bucket int, node string, _version int"


def made_up_texts() -> list[str | None]:
    rnd = random.Random(3)
    words = ["".join(rnd.choices("abcdefgh", k=rnd.randint(2, 7))) for _ in range(300)]
    texts = [" ".join(rnd.choices(words, k=rnd.randint(60, 90))) for _ in range(40)]
    notice = "This notice stands below very many of the made-up documents."
    texts[:12] = [f"{t}\n{notice}\n" for t in texts[:12]]
    near = texts[20].split()
    for at in range(8):  # near copies with one word changed
        texts.append(" ".join([*near[: 5 * at], "changed", *near[5 * at + 1 :]]))
    texts += [texts[5]] * 3 + [texts[6].upper()]
    texts += [None, "", " \n\t ", "one", "one two", "Mail a.b@c.example.org or 10.0.0.7, not 10.0.0.700; +1 (212) 555-0100."]
    texts += ["x" * 30000, " ".join(words * 20), "é ß 漢字   " * 9]
    return texts


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    texts = made_up_texts()
    rows = [(i, t, f"s{i % 3}" if i % 10 else None, 1, "x", 2, "y", 3) for i, t in enumerate(texts)]
    return rows


@pytest.fixture(scope="module")
def documents(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def odd(spark, rows):
    """With repeated rows and rows without an id."""
    return spark.createDataFrame([*rows, *rows[:5], (None, None, None, *rows[0][3:]), (None, "text", None, *rows[0][3:])], SCHEMA)


def collected(df) -> dict:
    return {row.doc_id: row for row in df.collect()}


@pytest.fixture(scope="module")
def vocabulary() -> bytes:
    return packing.read_vocabulary()


def test_every_operator_takes_odd_and_empty_tables(spark, documents, odd, vocabulary):
    labels = spark.createDataFrame([(1, 1), (2, 0), (None, 1), (3, None)], "doc_id long, toxic int")
    model = toxicity.train(documents, labels, epochs=2)
    operators = {
        "mix": mixing.with_copies,
        "shard": lambda d: sharding.shuffled_shards(d, 5),
        "copies": exact_copies.copy_groups,
        "quality": line_quality.judged,
        "personal": personal_data.personal_spans,
        "lines": repeated_lines.with_bitmaps,
        "similar": similar_texts.similar_groups,
        "toxic": lambda d: toxicity.scored(d, model),
        "scores": lambda d: lm_scoring.score_texts(d, lm_scoring.F.lit(False), vocabulary),
    }
    size = odd.count()
    for name, operator in operators.items():
        assert operator(odd).count() == size, name
        assert operator(documents.limit(0)).count() == 0, name
    assert packing.pack(documents.limit(0), vocabulary).count() == 0
    assert packing.pack(odd, vocabulary).where("start = 0").count() == size


def test_mixture_reaches_its_targets(documents):
    mixed = mixing.with_copies(documents).select("doc_id", "source", "_mix.*").collect()
    sources = defaultdict(list)
    for row in mixed:
        sources[row.source].append(row)
    total = sum(row.size for row in mixed)
    assert math.isclose(sum(own[0].target for own in sources.values()), total)
    weights = {"s0": 1, "s1": 2, "s2": 3, None: 1}
    free = {s: own[0].target / weights[s] for s, own in sources.items() if own[0].target < 3 * own[0].source_size - 1e-6}
    assert max(free.values()) - min(free.values()) < 1e-6
    for own in sources.values():
        largest = max(row.size for row in own)
        assert abs(sum(row.size * row.copies for row in own) - own[0].target) <= largest
        assert max(row.copies for row in own) <= 3
    assert mixing.repeated(documents).count() == sum(row.copies for row in mixed)


def test_shards_are_a_permutation_of_equal_parts(documents, rows):
    placed = sharding.shuffled_shards(documents, 5, bucket_bytes=20_000).select("doc_id", "_place.*").collect()
    assert sorted(row.doc_id for row in placed) == [row[0] for row in rows]
    slots = defaultdict(list)
    for row in placed:
        slots[row.shard].append(row.slot)
    assert all(sorted(own) == list(range(len(own))) for own in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1


def test_placing_records_in_shards_does_not_shuffle_them_again(documents):
    placed = sharding.shuffled_shards(documents, 5, bucket_bytes=20_000)
    plan = placed._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_exact_copies(documents, rows):
    found = collected(exact_copies.copy_groups(documents, block_chars=50))
    groups = defaultdict(list)
    for doc, text, *_ in rows:
        groups[(text or "").lower()].append(doc)
    for text, own in groups.items():
        for doc in own:
            row = found[doc]
            assert (row.keep_id, row.group_size, row.kept) == (max(own), len(own), doc == max(own))
            assert row.text_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_exact_copies_match_the_reference_sql(spark):
    import duckdb

    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    duckdb.sql(f"CREATE OR REPLACE VIEW documents AS SELECT * FROM read_parquet('{folder}/documents.parquet')")
    want = sorted(duckdb.sql(exact_copies.EXACT_DUPLICATES_SQL).fetchall())
    assert sorted(tuple(r) for r in exact_copies.exact_duplicates(spark, folder).collect()) == want


def linked(a: set, b: set, percent: int) -> bool:
    return bool(a and b) and 100 * len(a & b) >= percent * len(a | b)


@pytest.mark.parametrize(("width", "percent"), [(4, 85), (5, 80)])
def test_similar_texts(documents, rows, width, percent):
    sets = {}
    for doc, text, *_ in rows:
        words = (text or "").encode().lower().split()
        sets[doc] = {tuple(words[k : k + width]) for k in range(max(1, len(words) - width + 1))} if words else set()
    root = {doc: doc for doc in sets}
    for _ in sets:
        for a, b in itertools.combinations(sets, 2):
            if root[a] != root[b] and linked(sets[a], sets[b], percent):
                root[a] = root[b] = min(root[a], root[b])
    found = collected(similar_texts.similar_groups(documents, width, percent))
    assert {d: r.component_id for d, r in found.items()} == root
    assert {d: r.n_shingles for d, r in found.items()} == {d: len(s) for d, s in sets.items()}


def test_similar_sets_always_share_an_entry():
    rnd = np.random.default_rng(1)
    for n in (6, 7, 15, 16, 40, 150, 700):
        for frequent_share in (0, 0.5, 1):
            x = np.unique(rnd.integers(0, 2**63, n, np.uint64))
            y = np.unique(np.concatenate([x[rnd.permutation(len(x))[similar_texts._allowance(n, 85) :]]]))
            frequent = x[rnd.random(len(x)) < frequent_share]
            own = [similar_texts.entries(s, frequent, 85) for s in (x, y)]
            assert len(np.intersect1d(*own)), (n, frequent_share)


def test_parities_never_rule_out_a_similar_pair(spark):
    rnd = np.random.default_rng(2)
    pairs = []
    for n in (1, 7, 40, 150, 700, 5000):
        base = np.unique(rnd.integers(0, 2**63, n, np.uint64))
        for changed in {0, n // 25, n // 13, n // 12, n // 11, n // 3}:
            other = np.unique(np.concatenate([base[changed:], rnd.integers(0, 2**63, changed, np.uint64)]))
            shared = len(np.intersect1d(base, other))
            similar = 100 * shared >= 85 * (len(base) + len(other) - shared)
            sides = [[len(s), *similar_texts.parities(s).tolist()] for s in (base, other)]
            pairs.append((bool(similar), *sides[0], *sides[1]))
    names = [f"{side}_{c}" for side in "ab" for c in ("n", *similar_texts.PARITIES)]
    rows = spark.createDataFrame(pairs, ["similar", *names])
    found = rows.select("similar", similar_texts._possible("a", "b", 85).alias("possible")).collect()
    assert all(row.possible for row in found if row.similar)
    assert not all(row.possible for row in found)


def test_long_lists_are_compared_in_blocks(documents, monkeypatch):
    whole = {d: r.component_id for d, r in collected(similar_texts.similar_groups(documents)).items()}
    monkeypatch.setattr(similar_texts, "BLOCK", 2)
    assert {d: r.component_id for d, r in collected(similar_texts.similar_groups(documents)).items()} == whole


def test_components(spark):
    rnd = random.Random(2)
    edges = [(rnd.randrange(300), rnd.randrange(300)) for _ in range(180)] + [(i, i + 1) for i in range(400, 460)]
    root = {n: n for e in edges for n in e}
    for _ in range(80):
        for a, b in edges:
            root[a] = root[b] = min(root[a], root[b])
    alone = {n for n in root if all(a == b for a, b in edges if n in (a, b))}
    found = components.connected(spark.createDataFrame(edges, "a long, b long")).collect()
    assert {r.node: r.root for r in found} == {n: r for n, r in root.items() if n not in alone}


def test_personal_data_by_format_and_by_context(spark):
    # Numbers and addresses made up for this test.
    texts = ["Mail a.b@c.example.org or 10.0.0.7, not 10.0.0.700; +1 (212) 555-0100.", "pay 4111 1111 1111 1111 or 4111 1111 1111 1112"]
    texts += [f"the member no. 10{i}.20.30.40 came" for i in range(12)] + ["the member no. 12345678 came", "in the year 12345678 x"]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = collected(personal_data.personal_spans(documents))
    spans = {d: [(s.kind, texts[d][s.start : s.end]) for s in [*r.base, *r.found]] for d, r in found.items()}
    assert spans[0] == [("email", "a.b@c.example.org"), ("ip", "10.0.0.7"), ("phone", "+1 (212) 555-0100")]
    assert spans[1] == [("card", "4111 1111 1111 1111")]  # the second number fails its check digit
    assert spans[14] == [("id", "12345678")]


def test_identifiers_of_any_form_are_found_behind_trusted_words(spark):
    # Identifiers, names and the access token are made up for this test.
    token = "eyJ" + "aB3_" * 100
    values = ["123-45-6789", "555-123-4567", "AB-12345", "jdoe_smith", f"{token}.one", f"{token}.two"]
    texts = [f"é the  member\n10.{i}.30.40 came" for i in range(60)]
    texts += [f'é the  member\n"{value}", came' for value in values]
    texts += ["the member came", "he came and left", "page 7 of 9, line 7", "the member 7 left", "see AB-12345."]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = collected(personal_data.personal_spans(documents))
    spans = [[texts[d][s.start : s.end] for s in found[d].found] for d in range(60, len(texts))]
    assert spans == [*([value] for value in values), [], [], [], ["7"], ["AB-12345"]]
    assert all(s.value == texts[d][s.start : s.end] for d, row in found.items() for s in row.found)


def plain_formats(text: str) -> dict[str, list[tuple[int, int]]]:
    """Every match of the four formats, with failing ones dropped afterwards."""

    def luhn(digits: str) -> bool:
        own = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
        return sum(d - 9 * (d > 9) for d in own) % 10 == 0

    digits = lambda value: re.sub("[^0-9]", "", value)
    formats = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda v: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda v: all(int(n) <= 255 for n in v.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda v: 13 <= len(digits(v)) <= 19 and luhn(digits(v))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda v: 9 <= len(digits(v)) <= 15),
    }
    return {k: [m.span() for m in re.finditer(p, text) if valid(m[0])] for k, (p, valid) in formats.items()}


def test_personal_data_equals_plain_matching(spark):
    rnd = random.Random(9)
    # Fragments of addresses and numbers made up for this test.
    parts = ["a.b", "@", "x-y", ".org", "é", " ", "10", ".", "255", "4111 1111 1111 1111", "-", "+", "1 (212) ", "555-0100", "\n", ",", "7"]
    texts = ["".join(rnd.choices(parts, k=40)) for _ in range(400)] + [None, ""]
    found = collected(personal_data.located(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")))
    for doc, text in enumerate(texts):
        own = {k: [(s.start, s.end) for s in found[doc].base if s.kind == k] for k in personal_data.KINDS}
        assert own == plain_formats(text or ""), text
        assert len(found[doc].rest) == len(text or "")


def test_a_log_with_very_many_addresses_takes_seconds(spark):
    # Addresses and account numbers made up for this test.
    text = "".join(f"é u{i}@h.example account AB-{i} from 10.0.{i % 250}.7\n" for i in range(16_000))
    start = time.monotonic()
    row = personal_data.personal_spans(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert time.monotonic() - start < 60
    assert len(row.base) == 32_000 and all(text[s.start : s.end] == s.value for s in row.base)


def test_planted_identifiers_are_recalled(spark):
    rnd = random.Random(6)
    # Account numbers, addresses and filler made up for this test.
    words = ["".join(rnd.choices("aeioubcd", k=5)) for _ in range(400)]
    texts, planted = [], {}
    for i in range(600):
        own = rnd.choices(words, k=60)
        if i % 3 == 0:
            own[30:32] = ["account:", f"10.{i % 250}.{i // 250}.9"]
        elif i % 3 == 1:
            planted[i] = "".join(rnd.choices("ABCDEF", k=2)) + f"-{rnd.randrange(10**5, 10**6)}"
            own[40:42] = ["Account:", planted[i]]
        texts.append(" ".join(own))
    texts = [t for t in texts] + [f"{w} 10.1.1.{i % 250}" for i, w in enumerate(words * 6)]  # chance neighbours of addresses
    found = collected(personal_data.personal_spans(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")))
    values = {doc: [s.value for s in row.found] for doc, row in found.items()}
    assert sum(values[doc] == [value] for doc, value in planted.items()) >= 0.9 * len(planted)
    assert not any(own for doc, own in values.items() if doc not in planted)


def test_large_batches_are_worked_through_in_small_parts():
    batches = [pd.DataFrame({"doc_id": range(n)}) for n in (2500, 0, 3)]
    parts = list(common.in_parts(iter(batches), rows=1000))
    assert [len(part) for part in parts] == [1000, 1000, 500, 3]
    assert pd.concat(parts).doc_id.tolist() == [*range(2500), *range(3)]


def test_packing_is_an_exact_round_trip(documents, rows, vocabulary):
    tokenizers = pytest.importorskip("tokenizers")
    tokenizer = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces, sequences = defaultdict(list), defaultdict(list)
    for p in packing.pack(documents, vocabulary, capacity=128).collect():
        pieces[p.doc_id].append((p.start, bytes(p.ids)))
        sequences[p.sequence_id].append((p.offset, p.length))
    for doc, text, *_ in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        assert b"".join(ids for _, ids in sorted(pieces[doc])) == np.array(ids, "<u4").tobytes()
    for own in sequences.values():
        ends = list(itertools.accumulate(n for _, n in sorted(own)))
        assert [at for at, _ in sorted(own)] == [0, *ends[:-1]] and ends[-1] <= 128


def test_long_documents_are_packed_in_small_groups(spark, vocabulary):
    texts = [(i, f"word{i} " * 4000) for i in range(40)]
    long = spark.createDataFrame(texts, "doc_id long, text string")
    pieces = packing.pack(long, vocabulary, group_bytes=100_000).select("doc_id", "length", "doc_tokens", "sequence_id").collect()
    groups, tokens = defaultdict(set), defaultdict(int)
    for piece in pieces:
        groups[piece.sequence_id >> 32].add(piece.doc_id)
        tokens[piece.doc_id] += piece.length
    assert len(groups) > 5 and max(map(len, groups.values())) < 20
    assert tokens == {piece.doc_id: piece.doc_tokens for piece in pieces} and len(tokens) == 40


def test_first_fit_decreasing():
    lengths = np.array(sorted(random.Random(4).choices(range(1, 100), k=300), reverse=True))
    bins, offsets = packing.first_fit(lengths, 100)
    room: list[int] = []
    for length, own, at in zip(lengths.tolist(), bins.tolist(), offsets.tolist(), strict=True):
        want = next((i for i, free in enumerate(room) if free >= length), len(room))
        room += [100] * (want == len(room))
        assert (own, at) == (want, 100 - room[want])
        room[want] -= length


def test_repeated_lines(documents, rows):
    holders = defaultdict(set)
    key = lambda line: line.strip(" \t\n\v\f\r").lower()
    for doc, text, *_ in rows:
        for line in (text or "").split("\n"):
            holders[key(line)].add(doc)
    found = collected(repeated_lines.with_bitmaps(documents))
    dropped = 0
    for doc, text, *_ in rows:
        lines = (text or "").split("\n")
        want = [len(key(x)) < 40 or len(holders[key(x)]) < 5 or max(holders[key(x)]) == doc for x in lines]
        assert repeated_lines.kept_lines(found[doc].bitmap, len(lines)).tolist() == want
        dropped += len(lines) - sum(want)
    assert dropped >= 11


def test_quality_rules(documents, rows):
    found = collected(line_quality.judged(documents, max_documents=2, max_removed=0.1))
    for doc, text, *_ in rows:
        words = (text or "").encode().split()
        places = defaultdict(list)
        for i in range(len(words) - 2):
            places[tuple(words[i : i + 3])].append(i)
        covered = {i + k for own in places.values() if len(own) > 1 for i in own for k in range(3)}
        row = found[doc]
        assert (row.n_words, row.n_repeat_words) == (len(words), len(covered))
        assert row.base_failed == (len(words) < 50 or 2 * len(covered) > len(words))
        assert not (row.kept and row.base_failed)
    assert found[0].removed_words == 10 and not found[0].kept and found[30].kept


def test_template_documents_of_a_small_host_are_rejected(spark):
    # Templates and articles made up for this test.
    line = lambda name: " ".join(f"{name}{i}" for i in range(30))
    template = [f"{line('menu')}\n{line('notice')}\n{line('terms')}\nitem {i}" for i in range(12)]
    clean = [f"{line(f'a{i}x')}\n{line(f'b{i}x')}\n{line('menu')}" for i in range(30)]
    rows = [(i, text, host) for host in ("small", None) for i, text in enumerate(template + clean, 100 * (host is None))]
    # The same template in a few documents of another host is no boilerplate there.
    rows += [(200 + i, text, "other") for i, text in enumerate(template[:3])]
    found = collected(line_quality.judged(spark.createDataFrame(rows, "doc_id long, text string, source string")))
    assert not any(row.base_failed for row in found.values())
    assert {doc for doc, row in found.items() if not row.kept} == {*range(12), *range(100, 112)}


def test_lattice_sums_all_segmentations():
    pieces = {p.encode(): math.log(q) for p, q in {"a": 0.2, "b": 0.1, "ab": 0.3, "ba": 0.05, "aba": 0.15, "bb": 0.1}.items()}

    def total(word: bytes) -> float:
        return 1.0 if not word else sum(math.exp(s) * total(word[len(p) :]) for p, s in pieces.items() if word.startswith(p))

    words = [b"a", b"ab", b"abab", b"babba", b"abaabbab" * 6]
    got = lm_scoring.Lattice(pieces).score(words)
    assert np.allclose(got[:4], [math.log10(total(w)) for w in words[:4]])
    assert np.isclose(lm_scoring.Lattice(pieces)._long(words[3]) / math.log(10), got[3])
    assert got[4] < got[3]


def test_word_model_scores(documents, rows, vocabulary, monkeypatch):
    monkeypatch.setattr(lm_scoring, "CARRIED_WORDS", 100)
    found = collected(lm_scoring.score_texts(documents, lm_scoring.F.col("doc_id") % 4 == 0, vocabulary))
    tokens = {doc: [*(text or "").encode().lower().split(), None] for doc, text, *_ in rows}
    counts = Counter(w for doc, own in tokens.items() if doc % 4 for w in own)
    below = sum(counts.values()) + len(counts) + 1
    for doc, own in tokens.items():
        assert math.isclose(found[doc].base_score, sum(math.log10((counts[w] + 1) / below) for w in own), rel_tol=1e-9)
        assert found[doc].n_known == sum(counts[w] > 0 for w in own)


def test_toxicity_finds_held_out_documents_and_their_sentences():
    rnd = random.Random(5)
    words = ["".join(rnd.choices("aeioubcdfg", k=6)) for _ in range(200)]

    def text(toxic: bool) -> str:
        own = [" ".join(rnd.choices(words, k=9)) + "." for _ in range(8)]
        if toxic:  # stand-ins for insults, made up for this test
            own[rnd.randrange(8)] += f" You {rnd.choice(['grobble', 'snarkle'])} fool."
        return " ".join(own)

    labels = np.array([i % 5 == 0 for i in range(400)], int)
    texts = [text(bool(y)) for y in labels]
    model = toxicity.Model(*toxicity.fit(texts[:300], labels[:300], np.ones(300)))
    predicted = np.array([model.score(t) >= toxicity.THRESHOLD for t in texts[300:]])
    assert (predicted == (labels[300:] > 0)).mean() > 0.95
    assert "fool" in model.worst_sentence(texts[300])


def test_sources_come_near_their_targets_in_spite_of_large_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    mixed = mixing.with_copies(documents.withColumns({c: mixing.F.lit(1) for c in ("target", "part", "cut", "before", "plan", "order")}))
    rows = mixed.groupBy("source").agg({"_mix.target": "max"}).collect()
    taken = {r.source: r.taken for r in mixed.selectExpr("source", "_mix.size * _mix.copies t").groupBy("source").agg(mixing.F.sum("t").alias("taken")).collect()}
    for row in rows:
        assert abs(taken[row.source] - row[1]) <= 0.05 * row[1], row
    assert mixed.where("_mix.copies > 3").isEmpty()


def test_documents_left_with_few_words_are_rejected(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    found = line_quality.judged(spark.read.parquet(f"{folder}/documents.parquet"))
    depleted = found.where("NOT base_failed AND NOT kept")
    assert not depleted.isEmpty() and depleted.where("removed_words = 0").isEmpty()


def test_worst_sentences_are_located(spark):
    # Stand-ins for insults, made up for this test.
    weights = np.zeros(toxicity.BUCKETS, np.float32)
    weights[toxicity.features_of("grobble")] = 9
    texts = ["É fine. You grobble! Bye.", "", None, "one\ntwo", "grobble. grobble."]
    rows = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, _toxicity string")
    found = [row._toxicity for row in toxicity.scored(rows, toxicity.Model(weights, -5.0)).sort("doc_id").collect()]
    assert [(f.start, f.end) for f in found] == [(8, 20), (0, 0), (0, 0), (0, 3), (0, 8)]
    assert [f.score > 0.9 for f in found] == [True, False, False, False, True]


def test_pipeline_stages_tell_rows_with_the_same_id_apart(spark):
    words = [f"word{i}" for i in range(60)]
    a, b, near = " ".join(words), " ".join(reversed(words)), " ".join([*words[:59], "other"])
    schema = "doc_id long, text string, source string, _version int, _copy int, _kept int, target int, document int, rows int"
    extra = ("s", 1, 2, 3, 4, 5, 6)

    def left(stage, texts: list[tuple]) -> list[tuple]:
        docs = spark.createDataFrame([(*row, *extra) for row in texts], schema)
        result = stage(spark, docs, "")
        assert result.columns == docs.columns
        return sorted(((r.doc_id, r.text) for r in result.collect()), key=str)

    exact = [(5, a), (5, b), (9, a.upper()), (7, b), (7, b), (None, None), (3, "")]
    assert left(corpus_pipeline.drop_exact_copies, exact) == sorted([(9, a.upper()), (7, b), (3, "")], key=str)
    similar = [(5, near), (5, b), (3, a), (6, b), (6, b), (8, None), (9, " ")]
    assert left(corpus_pipeline.drop_near_copies, similar) == sorted([(3, a), (5, b), (8, None), (9, " ")], key=str)
    assert corpus_pipeline.mix_sources(spark, spark.createDataFrame([(1, a, *extra)], schema), "").count() == 1


def test_pipeline_runs_all_stages(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    left = corpus_pipeline.drop_near_copies(spark, corpus_pipeline.drop_exact_copies(spark, documents, folder), folder)
    assert left.columns == documents.columns
    assert 0 < left.count() < documents.count()
    packed = corpus_pipeline.run(spark, folder)
    assert packed.groupBy("sequence_id").sum("length").where("`sum(length)` > 1024").isEmpty()
