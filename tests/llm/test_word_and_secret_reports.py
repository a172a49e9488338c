"""Spelling variants, secrets and source divergence against brute-force versions, on documents made up for these tests."""

from __future__ import annotations

import random
import re
import string
from collections import Counter

import pytest

from carepulse.llm import packing, secret_scan, source_divergence, spelling_variants

# Columns beside those that are read clash with names that the operators use inside.
SCHEMA = "doc_id long, text string, lang string, source string, word string, n int, id string, term string, total int, base int"
EXTRA = ("w", 1, "i", "t", 2, 3)


def made_up_rows() -> list[tuple]:
    rnd = random.Random(5)
    stems = ["".join(rnd.choices("abcé", k=rnd.randint(4, 8))) for _ in range(60)]
    stems += ["x" * 70 + "yz", "x" * 71 + "yz", "x" * 70 + "yy", "aabbaa" * 11, "aabbaa" * 11 + "a"]
    rows = []
    for i in range(80):
        words = [w.upper() if rnd.random() < 0.1 else w for w in rnd.choices(stems, range(len(stems), 0, -1), k=40)]
        for at in range(0, 40, 7):  # made-up misspellings
            cut = rnd.randrange(len(words[at]))
            words[at] = words[at][:cut] + rnd.choice(["", "b", "ab"]) + words[at][cut + 1 :]
        rows.append((i, rnd.choice([" ", "\n", ", ", "7"]).join(words), rnd.choice("pqr"), rnd.choice("stuv"), *EXTRA))
    rows += [(80, None, None, None, *EXTRA), (81, "", "", "s", *EXTRA), (82, "12 34", "silent", "s", *EXTRA)]
    return [*rows, (83, None, "silent", "t", *EXTRA), (None, "aabbb", "p", None, *EXTRA), rows[0], rows[0]]


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    return made_up_rows()


@pytest.fixture(scope="module")
def documents(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def ascii_lower(text: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def test_spelling_groups_equal_comparing_all_words(documents, rows):
    uses = Counter(ascii_lower(run) for _, text, *_ in rows for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""))
    words = {w: n for w, n in uses.items() if len(w) >= 5 and n >= 3}
    near = {w: [v for v in words if one_edit(v, w)] for w in words}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-words[v], v), default=None)
        form[w] = best if best and words[best] >= 2 * words[w] else None

    def root(w: str) -> str:
        return root(form[w]) if form[w] else w

    expected = {(w, form[w], root(w), n, len(near[w]), words.get(form[w])) for w, n in words.items()}
    got = spelling_variants.spelling_groups(documents).collect()
    assert len(got) == len(expected)
    assert {tuple(row) for row in got} == expected
    assert any(form.values()) and max(map(len, words)) > spelling_variants.LONG


def test_a_very_long_word_takes_linear_room():
    word = "ab" * 20_000
    names, kinds = spelling_variants.rotations(word)
    assert len(names) == len(kinds) == 2 * len(word) + 1
    assert sum(map(len, names)) < 100 * len(names)
    shorter, _ = spelling_variants.rotations(word[:-1])
    assert set(names[len(word) + 1 :]) & set(shorter[: len(word)])


@pytest.mark.parametrize("letters", [spelling_variants.LONG - 1, spelling_variants.LONG, spelling_variants.LONG + 1])
def test_words_around_the_length_limit_meet(letters):
    rnd = random.Random(letters)
    word = "".join(rnd.choices("abc", k=letters))
    longer = word[:9] + "d" + word[9:]
    replaced = word[:9] + "d" + word[10:]
    whole, without = (set(part) for part in (spelling_variants.rotations(word)[0][: letters + 1], spelling_variants.rotations(word)[0][letters + 1 :]))
    assert len(whole & set(spelling_variants.rotations(longer)[0][letters + 2 :])) == 1
    assert len(without & set(spelling_variants.rotations(replaced)[0][letters + 1 :])) == 1


def expected_divergence(rows: list[tuple], min_documents: int, top: int) -> set[tuple]:
    texts = [(lang or "", source or "", ascii_lower(text or "")) for _, text, lang, source, *_ in rows]
    texts = [(lang, source, re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text)) for lang, source, text in texts]
    expected = set()
    for lang in {lang for lang, *_ in texts}:
        held = Counter(term for own, _, words in texts if own == lang for term in set(words))
        kept = [term for term, n in held.items() if n >= min_documents]
        uses = {source: Counter() for own, source, _ in texts if own == lang}
        for own, source, words in texts:
            if own == lang:
                uses[source].update(words)

        def p(counts: Counter) -> dict[str, int]:
            whole = sum(counts[t] for t in kept) + len(kept)
            return {t: 1 + 10**9 * (counts[t] + 1) // whole for t in kept}

        all_uses = p(sum(uses.values(), Counter()))
        own = {source: p(counts) for source, counts in uses.items()}
        for s, counts in uses.items():
            pairs = [(sum((own[s][t] - own[o][t]) ** 2 // own[o][t] for t in kept), o) for o in uses if o != s]
            terms = [
                ((own[s][t] - all_uses[t]) ** 2 // all_uses[t], t) for t in kept if counts[t] and own[s][t] > all_uses[t]
            ]
            for part, found in (("pair", pairs), ("term", terms)):
                found.sort(key=lambda row: (-row[0], row[1].encode()))
                found = found[:top] if part == "term" else found
                expected |= {(lang, s, part, item, value, i) for i, (value, item) in enumerate(found, 1)}
    return expected


def test_divergence_equals_exact_arithmetic(documents, rows):
    got = source_divergence.divergence(documents, top=9).collect()
    expected = expected_divergence(rows, 3, 9)
    assert len(got) == len(expected)
    assert {tuple(row) for row in got} == expected
    assert any(row.lang == "silent" and row.value == 0 for row in got)


def test_long_division_is_exact():
    rnd = random.Random(1)
    for _ in range(300):
        whole = rnd.randint(1, 9 * 10**15)
        part = rnd.randint(0, whole)
        assert int(source_divergence.billionths(part, whole)) == 10**9 * part // whole


def test_counts_are_handed_on_when_many_are_held(documents, rows, monkeypatch):
    monkeypatch.setattr(source_divergence, "HELD_TERMS", 10)
    monkeypatch.setattr(spelling_variants, "HELD_WORDS", 10)
    got = source_divergence.term_counts(documents).groupBy("term").sum("n").collect()
    uses = Counter(t.decode() for _, text, *_ in rows for t in source_divergence.terms((text or "").encode()))
    assert dict(map(tuple, got)) == uses
    assert sum(row.n for row in spelling_variants.word_counts(documents).collect()) == sum(
        len(re.findall("[A-Za-zÀ-ÿ]+", text or "")) for _, text, *_ in rows
    )


@pytest.fixture(scope="module")
def vocabulary() -> bytes:
    return packing.read_vocabulary()


def plain_formats(text: str) -> list[str]:
    """Every match of the three formats, with failing ones dropped afterwards."""
    found = []
    assign = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    for order, (kind, pattern, group, least) in enumerate(
        [("assign", f"(?ai:{assign})", 2, 6), ("access", "AKIA[A-Z0-9]+", 0, 20), ("hex", "[0-9a-f]+", 0, 24)]
    ):
        found += [(m.start(), order, f"{kind}:{m.start()}:{m.end()}") for m in re.finditer(pattern, text) if len(m[group]) >= least]
    return [listed for *_, listed in sorted(found)]


def test_secrets_by_format_equal_plain_matching(spark, vocabulary):
    rnd = random.Random(2)
    # Made-up fragments; none of these credentials exists.
    parts = ["token", "Secret", "api_key", "APIKEY", ":", "=", " ", '"', "'", "abc", "a1b2c3", "AKIA", "AKIAQ", "0123456789ab", "ſecret", "é", "\n", "K"]
    texts = ["".join(rnd.choices(parts, k=30)) for _ in range(400)] + [None, "", "token=" + "x" * 50_000, "ab" * 40_000]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in secret_scan.secret_spans(rows, vocabulary).collect():
        assert [f"{s.kind}:{s.start}:{s.end}" for s in row.base] == plain_formats(texts[row.doc_id] or "")


def test_random_strings_are_found_and_ordinary_ones_are_not(spark, vocabulary):
    rnd = random.Random(4)
    # Made-up random strings in place of real secrets.
    secrets = ["".join(rnd.choices(string.ascii_letters + string.digits, k=rnd.randint(24, 60))) for _ in range(200)]
    ordinary = [
        "getElementsByTagNameAndClass", "src/main/java/org/example/common/Utils2", "test_every_operator_takes_odd_tables",
        "Donaudampfschifffahrtsgesellschaft", "INTERNATIONALIZATION", "12345678901234567890123", "a" * 500, "-" * 80,
        "D41D8CD98F00B204E9800998ECF8427E", "123E4567-E89B-12D3-A456-426614174000", "2024-01-10T17-33-00Z",
        "unübertrefflicheZusammenhänge2",
    ]
    texts = [f"é the value {s} follows" for s in secrets + ordinary]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {row.doc_id: [(s.start, s.end) for s in row.found] for row in secret_scan.secret_spans(rows, vocabulary).collect()}
    caught = [found[i] == [(12, 12 + len(s))] for i, s in enumerate(secrets)]
    assert sum(caught) >= 0.97 * len(secrets)
    assert not any(found[i] for i in range(len(secrets), len(texts)))


def test_empty_tables_have_no_results(spark, documents, vocabulary):
    empty = documents.limit(0)
    assert spelling_variants.spelling_groups(empty).count() == 0
    assert source_divergence.divergence(empty).count() == 0
    assert secret_scan.secret_spans(empty, vocabulary).count() == 0


def test_a_language_with_one_source_has_only_terms(spark):
    rows = spark.createDataFrame([(i, "aa bb", "p", "s") for i in range(4)] + [(9, "aa", "q", "s")], "doc_id long, text string, lang string, source string")
    assert source_divergence.divergence(rows).count() == 0
