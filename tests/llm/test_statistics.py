"""Source divergences, importance resampling and license scans against brute-force versions."""

import hashlib
import math
import re
import zlib
from collections import Counter, defaultdict

import pytest

from reelpulse.llm import divergence, licenses, queries, resampling
from reelpulse.llm.license_templates import NAMES, TEMPLATES

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(65, 91)}


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/odd"


@pytest.fixture(scope="module")
def docs(spark, folder):
    return spark.read.parquet(f"{folder}/documents.parquet").collect()


def odd_rows(spark):
    """Made-up rows with nulls, equal rows, and columns named like the operators' own."""
    rows = [(1, None, "en", "a"), (2, "", "en", None), (3, "x Ünï x-Y 12", None, "b"), (4, "x y", None, "b"),
            (4, "x y", None, "b"), (5, "word " * 60_000, "en", "a"), (6, "word other", "en", "c"), (None, "no id", "en", "c")]
    return spark.createDataFrame([(*r, 1, "s", 2.0) for r in rows],
                                 "doc_id long, text string, lang string, source string, n long, counts string, weight double")


def divergences(rows, min_docs, top):
    in_docs, groups = defaultdict(Counter), defaultdict(lambda: defaultdict(Counter))
    for row in rows:
        found = Counter(TERM.findall((row.text or "").translate(str.maketrans(LOWER))))
        in_docs[row.lang or ""].update(found.keys())
        groups[row.lang or ""][row.source or ""].update(found)
    out = []
    for lang, sources in groups.items():
        kept = [term for term, n in in_docs[lang].items() if n >= min_docs]

        def shares(counts):
            total = sum(counts[t] for t in kept) + 2 * len(kept)
            return {t: 1 + 10 ** 9 * (counts[t] + 2) // total for t in kept}

        p = {source: shares(counts) for source, counts in sources.items()}
        q = shares(sum(sources.values(), Counter()))
        for source in sources:
            pairs = [(-sum((p[source][t] - p[other][t]) ** 2 // (p[source][t] + p[other][t]) for t in kept), other)
                     for other in sources if other != source]
            terms = [(-((p[source][t] - q[t]) ** 2 // (p[source][t] + q[t])), t)
                     for t in kept if sources[source][t] and p[source][t] > q[t]]
            for part, found in (("pair", pairs), ("term", terms)):
                ordered = sorted(found, key=lambda x: (x[0], x[1].encode()))
                out += [(lang, source, part, item, -value, i + 1) for i, (value, item) in enumerate(ordered)
                        if part == "pair" or i < top]
    return sorted(out)


def test_divergences(spark, folder, docs, monkeypatch):
    assert sorted(map(tuple, queries.source_divergences(spark, folder).collect())) == divergences(docs, 10, 10)
    odd = odd_rows(spark)
    monkeypatch.setattr(divergence, "HELD", 3)  # stripes are written out again and again
    monkeypatch.setattr(divergence, "CELLS", 4)
    for min_docs in (1, 2, 99):
        assert sorted(map(tuple, divergence.audit(odd, min_docs=min_docs, top=2).collect())) == \
            divergences(odd.collect(), min_docs, 2)
    assert divergence.audit(odd.limit(0)).collect() == []


def test_large_counts_keep_every_digit():
    import numpy as np
    count, total = np.array([12_345_678_901_234, 0]), np.array([90_000_000_000_000] * 2)
    assert divergence._share(count, total, 7).tolist() == [1 + 10 ** 9 * (int(c) + 2) // (90_000_000_000_000 + 14)
                                                           for c in count]


def resampled(rows, target, longest, buckets, percent, min_words):
    def features(text):
        words = WORD.findall((text or "").translate(str.maketrans(LOWER)))
        return len(words), [zlib.crc32(" ".join(words[i:i + n]).encode()) % buckets
                            for n in range(1, longest + 1) for i in range(len(words) - n + 1)]

    scanned = [(row.doc_id, *features(row.text)) for row in rows]
    ours = Counter(b for _, _, found in scanned for b in found)
    theirs = Counter(b for text in target for b in features(text)[1])
    s, t = sum(ours.values()) + buckets, sum(theirs.values()) + buckets
    gain = {b: math.floor(1000 * math.log((theirs[b] + 1) * s / ((ours[b] + 1) * t))) for b in ours}
    out = []
    for id_, n_words, found in scanned:
        weight = sum(map(gain.get, found)) // len(found) if found else 0
        h = int(hashlib.sha256(f"7:{'' if id_ is None else id_}".encode()).hexdigest()[:8], 16)
        out.append((id_, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2 ** 32))), n_words))
    able = sorted((r for r in out if r[4] >= min_words), key=lambda r: (-r[3], r[0] is not None, r[0]))
    drawn = able[:percent * len(able) // 100]
    return Counter(r[:4] for r in out), [(r[0], r[3]) for r in drawn]


def same_draw(found, want, drawn):
    rows = found.collect()
    assert Counter((r.doc_id, r.n_features, r.weight, r.score) for r in rows) == want
    ranked = sorted((r for r in rows if r["rank"] is not None), key=lambda r: r["rank"])
    assert [r["rank"] for r in ranked] == list(range(1, len(drawn) + 1))
    assert [(r.doc_id, r.score) for r in ranked] == drawn


def test_resampling(spark, folder, docs):
    target = spark.read.parquet(f"{folder}/benchmark.parquet")
    texts = [r.text for r in target.collect()]
    same_draw(queries.resampled_documents(spark, folder), *resampled(docs, texts, 2, 10_000, 25, 20))
    odd = odd_rows(spark)
    found = resampling.draw(odd, target, longest=3, buckets=50, percent=70, min_words=1, keep=("n", "lang"))
    same_draw(found, *resampled(odd.collect(), texts, 3, 50, 70, 1))
    assert resampling.draw(odd.limit(0), target).collect() == []


@pytest.mark.parametrize("longest", [1, 2, 5])
def test_running_checksums_give_those_of_every_run(longest):
    texts = ["a bc def", None, "", "é" * 50_000 + " tail of a very long word", "one"]
    crc, text, n_words = resampling.features(texts, longest)
    want = []
    for i, words in enumerate([WORD.findall(t or "") for t in texts]):
        assert n_words[i] == len(words)
        want += [(zlib.crc32(" ".join(words[k:k + n]).encode()), i)
                 for n in range(1, longest + 1) for k in range(len(words) - n + 1)]
    assert sorted(zip(crc.tolist(), text.tolist())) == sorted(want)


def test_license_names(spark, folder, docs):
    want = Counter()
    for doc in docs:
        words = WORD.findall((doc.text or "").translate(str.maketrans(LOWER)))
        found = sorted((i, label) for label, (name,) in NAMES.items() for i in range(len(words))
                       if words[i:i + len(name.split())] == name.split())
        want[doc.doc_id, len(words), len(found), found[0][0] if found else None, found[-1][0] if found else None,
             ",".join(sorted({label for _, label in found}))] += 1
    rows = queries.license_labels(spark, folder).collect()
    assert Counter(tuple(row)[:6] for row in rows) == want
    for row in rows:
        assert set(row.labels.split(",")) >= set(row.base_labels.split(",")) - {""}
        assert 0 <= row.score <= 1 and (row.score > 0) == bool(row.labels)


def filled(template):
    """The template with its optional parts, and names put in."""
    return re.sub(r"<<any [0-9]+>>", "Ada and Co", re.sub(r"<<(optional|end)>>", "", template))


def bare(template):
    """The template without its optional parts and names."""
    while (shorter := re.sub(r"<<optional>>(?:(?!<<optional>>).)*?<<end>>", "", template, flags=re.S)) != template:
        template = shorter
    return re.sub(r"<<any [0-9]+>>", "", template)


@pytest.mark.parametrize("label", TEMPLATES)
def test_license_wording(label):
    known = licenses.Templates(TEMPLATES)
    for template in TEMPLATES[label]:
        for text in (filled(template), bare(template)):
            words = WORD.findall(text.translate(str.maketrans(LOWER)))
            n_words, found = known.find(f"Before it. {text.upper()}\n\n And after.")
            assert n_words == len(words) + 4
            assert (label, 2, 2 + len(words)) in found
            broken = " ".join(words[:3] + ["not"] + words[3:])  # one word more than the wording has
            assert label not in {name for name, first, end in known.find(broken)[1] if end - first == len(words) + 1}


def test_licenses_in_long_and_odd_texts(spark):
    known = licenses.Templates(NAMES)
    text = "word " * 300_000 + "MIT License " + "word " * 300_000 + "CC-BY"
    assert known.find(text) == (600_004, [("mit", 300_000, 300_002), ("cc-by", 600_002, 600_004)])
    found = licenses.scan(odd_rows(spark).withColumnRenamed("counts", "licenses")).select("licenses.*").collect()
    assert all(r.matches == [] and r.score == 0 for r in found) and len(found) == 8
    assert licenses.scan(odd_rows(spark).limit(0)).collect() == []
    for wrong in ("<<optional>> open", "closed <<end>>", "<<any 3>> words first", "<<optional>>all<<end>>"):
        with pytest.raises(ValueError):
            licenses.compile_template("wrong", wrong)
