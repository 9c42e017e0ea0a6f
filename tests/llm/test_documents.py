"""Corpus operators against brute-force versions, on the small tables with odd rows and made-up texts."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest
import xxhash

import corpus_pipeline
from reelpulse.llm import contamination, line_rules, lines, passages, simhash

WORD = re.compile(r"[^\x20\x09-\x0D]+")
ODD = [(900, None), (901, ""), (902, " \n\t "), (903, "a " * 3000), (904, "a " * 3000), (None, "no id at all")]


@pytest.fixture(scope="module")
def docs(spark, data_root):
    return spark.read.parquet(f"{data_root}/odd/documents.parquet")


@pytest.fixture(scope="module")
def texts(docs):
    return [(r.doc_id, r.text) for r in docs.collect()]


def made(spark, rows):
    """Rows with columns named like the operators' own."""
    return spark.createDataFrame([(*r, 1, "x") for r in rows], "doc_id long, text string, hash int, place string")


def without_repeats(rows, size):
    words = [(i, WORD.findall(t or "")) for i, t in rows]
    times = Counter(tuple(w[j:j + size]) for _, w in words for j in range(len(w) - size + 1))
    out = []
    for i, w in words:
        gone = {k for j in range(len(w) - size + 1) if times[tuple(w[j:j + size])] > 1 for k in range(j, j + size)}
        out.append((i, " ".join(x for k, x in enumerate(w) if k not in gone), len(w), len(gone)))
    return sorted(out, key=str)


def test_repeated_passages(spark, docs, texts):
    assert sorted(map(tuple, passages.remove_repeats(docs).collect()), key=str) == without_repeats(texts, 35)
    random.seed(2)
    rows = ODD + [(i, " ".join(random.choice("ab") for _ in range(random.randint(0, 40)))) for i in range(60)]
    rows += rows[:3]
    for size in (10, 17):
        got = passages.remove_repeats(made(spark, rows), window=size).collect()
        assert sorted(map(tuple, got), key=str) == without_repeats(rows, size)


def within_one(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) <= 1
    a, b = sorted((a, b), key=len)
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def test_near_repeated_lines(spark):
    random.seed(4)
    rows = [(i, "\n".join(" ".join(random.choice("abc") for _ in range(random.randint(1, 8)))
                          for _ in range(random.randint(0, 5)))) for i in range(150)] + ODD[:3]
    rows += [(200, "Released under  the MIT License.\n\n}\n日本語の長い行です\nété"), (201, "}\n{\n\n日本語の長い行でず\nété\n日本語の長い線だす"),
             (202, "Released under the MIT License.\nreleased under the MIT License.\nReleased under the BSD License.")]
    seen, want = defaultdict(list), []
    for i, text in sorted(rows):
        parts, gone = text.split("\n") if text else [], set()
        for n, line in enumerate(parts):
            words = WORD.findall(line)
            units = words if len(words) >= 6 else " ".join(words)
            kind, size = type(units), len(units)
            if units:
                near = [other for k in (-1, 0, 1) if min(size, size + k) >= 6 for other in seen[kind, size + k]]
                if units in seen[kind, size] or any(within_one(units, other) for other in near):
                    gone.add(n)
                seen[kind, size].append(units)
        want.append((i, "\n".join(p for n, p in enumerate(parts) if n not in gone), len(parts), len(gone)))
    got = lines.remove_near_repeats(made(spark, rows)).collect()
    assert sorted(map(tuple, got)) == sorted(want)


def fingerprint(text):
    words = WORD.findall((text or "").encode().lower().decode())
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("bits", [4, 7])
def test_near_duplicate_groups(docs, texts, bits):
    prints = sorted((i, fingerprint(t)) for i, t in texts)
    root = {i: i for i, _ in prints}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for n, (i, a) in enumerate(prints):
        for j, b in prints[:n]:
            if (a ^ b).bit_count() <= bits:
                x, y = sorted((find(i), find(j)))
                root[y] = x
    got = simhash.near_duplicates(docs, max_bits=bits).collect()
    assert sorted(map(tuple, got)) == [(i, f"{a:016x}", find(i)) for i, a in prints]


def counts(text):
    text = text or ""
    words, seen, again, repeated = WORD.findall(text), set(), 0, set()
    for line in text.split("\n"):
        if WORD.search(line):
            again += line in seen
            seen.add(line)
    times = Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
    for i in range(len(words) - 4):
        if times[tuple(words[i:i + 5])] > 1:
            repeated.update(range(i, i + 5))
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), again, len(repeated),
            len(words) < 10 or 100 * len(repeated) > 20 * len(words))


def test_quality_counts(spark, texts):
    for row in line_rules.clean_lines(made(spark, texts + ODD)).collect():
        c = row.cleaned
        assert (c.n_words, c.word_chars, c.n_symbols, c.n_dup_lines, c.n_repeat_words, c.base_failed) == counts(row.text)
        assert not (c.kept and c.base_failed)


def test_benchmark_leaks_with_other_numbers(spark):
    # Questions and copies made up for the test.
    item = "A train leaves Paris with 120 people and travels 300 km in 3 hours before it stops. How many people leave?"
    items = spark.createDataFrame([(1, item), (2, None), (3, "too short")], "item_id long, text string")
    moved = item.replace("Paris", "Rome").replace("120", "90").replace("300 km", "450 miles").replace(" 3 ", " 5 ")
    rows = ODD + [(1, f"Some words first. {item} And more."), (2, moved), (3, "nothing of the kind " * 9),
                  (4, " ".join(item.split()[:5]))]
    assert {r.doc_id for r in contamination.leaks(made(spark, rows), items).collect()} == {1, 2}


def test_benchmark_leaks_in_changed_copies(spark):
    # Questions and copies made up for the test.
    words = [f"w{chr(97 + i // 26)}{chr(97 + i % 26)}" for i in range(60)]
    accents = "Près de Évry, le garçon André achète 3 pommes et 5 poires à Paris, puis où va-t-il après le déjeuner à Lyon?"
    twice = "She told Anna that 7 of the boxes were red and that 7 of the bags were blue so how many were there"
    items = spark.createDataFrame([(1, " ".join(words)), (2, accents), (3, twice)], "item_id long, text string")
    rows = [(1, " ".join(words[:30] + ["added"] + words[30:])), (2, " ".join(words[:28])), (3, accents.upper()),
            (4, accents.lower()), (5, accents.replace("3", "4").replace("5", "4")), (6, twice.replace("7", "8", 1)),
            (7, " ".join(words[:12])), (8, f"{' '.join(words)} {' '.join(words)}")]
    found = sorted((r.doc_id, r.item_id) for r in contamination.leaks(made(spark, rows), items).collect())
    assert found == [(1, 1), (2, 1), (3, 2), (4, 2), (5, 2), (6, 3), (8, 1), (8, 1)]


def test_stages_keep_documents_without_or_with_equal_ids(spark, tmp_path):
    one, two, three, leak = (" ".join(f"{word}{i}{word}" for i in range(40)) for word in ("red", "green", "blue", "grey"))
    rows = [(None, one), (None, two), (None, two), (1, two), (2, three), (2, three), (2, one), (None, leak)]
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    kept = corpus_pipeline.drop_near_duplicates(spark, made(spark, rows), str(tmp_path))
    assert sorted(((r.doc_id, r.text) for r in kept.collect()), key=str) == sorted(
        [(1, two), (2, three), (2, one), (None, leak)], key=str)
    clean = corpus_pipeline.drop_benchmark_leaks(spark, made(spark, rows), str(tmp_path))
    assert sorted(((r.doc_id, r.text) for r in clean.collect()), key=str) == sorted(rows[:-1], key=str)


def test_empty_tables(spark):
    none = made(spark, ODD).limit(0)
    for result in (passages.remove_repeats(none), lines.remove_near_repeats(none), simhash.near_duplicates(none),
                   line_rules.clean_lines(none), contamination.leaks(none, none, item_col="hash")):
        assert result.count() == 0


def test_digest_of_kept_words(spark):
    got = passages.remove_repeats(made(spark, [(1, "é  b\nc")])).first()
    assert hashlib.sha256(got.text.encode()).hexdigest() == hashlib.sha256("é b c".encode()).hexdigest()
