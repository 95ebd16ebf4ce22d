"""Collocations held against counting every phrase in plain Python."""

import itertools
import random
import re
from collections import Counter

import numpy as np

from fundlake.llm import phrases

SCHEMA = "text string, lang string, word string, n int, _key string"


def _brute(rows, least, top):
    totals, counts = Counter(), {}
    for text, language, *_ in rows:
        found = counts.setdefault(language or "und", Counter())
        lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[language or "und"] += len(words)
            found.update(tuple(words[i:i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    result = []
    for language, found in counts.items():
        frequent = {p: a for p, a in found.items() if len(p) > 1 and a >= least}
        inside = {p[i:i + k] for p, a in frequent.items() for k in range(2, len(p)) for i in range(len(p) - k + 1) if a >= found[p[i:i + k]]}
        n, scored = totals[language], []
        for phrase in frequent.keys() - inside:
            a = found[phrase]
            score, _, left, right = min((1000 * a * n // (found[phrase[:k]] * found[phrase[k:]]), k, found[phrase[:k]], found[phrase[k:]]) for k in range(1, len(phrase)))
            scored.append((-score, -a, " ".join(phrase).encode(), left, right))
        result += [(language, rank, name.decode(), -a, left, right, n, -score) for rank, (score, a, name, left, right) in enumerate(sorted(scored)[:top], 1)]
    return sorted(result)


def test_collocations_match_counting_every_phrase(spark):
    rng = random.Random(5)
    words = ["new", "York", "city", "of", "the", "é", "日本", "a-b", "#", "x" * 300]
    rows = [("".join(rng.choice(words) + rng.choice([" ", " ", " ", "\t", "  ", ", ", ".\n", "\r\n", "\v"]) for _ in range(rng.randrange(60))),
             rng.choice(["en", "de", None]), "clash", 1, "clash") for _ in range(80)]
    rows += [(None, "en", None, None, None), ("", None, None, None, None), ("... ?! \n", "fr", None, None, None), ("New York " * 40_000, "long", None, None, None)]
    rows += [rows[0]] * 5
    table = spark.createDataFrame(rows, SCHEMA)
    for least, top in ((4, 2000), (15, 7)):
        assert sorted(map(tuple, phrases.collocations(table, least, top).collect())) == _brute(rows, least, top)
    assert phrases.collocations(table.limit(0)).count() == 0


def test_texts_longer_than_a_stretch(spark, monkeypatch):
    monkeypatch.setattr(phrases, "_STRETCH", 50)
    texts = [np.frombuffer(b"one two, three four five six seven\neight " * 9, np.uint8).tobytes().decode(), "x" * 200, "a b. " * 50]
    import pyarrow as pa
    joined = b"".join(s.tobytes() for s in phrases._stretches(pa.array(texts)))
    assert joined == "\n".join(texts).replace(",", "\n").replace(".", "\n").encode()
    assert all(s.tobytes().endswith(b"\n") for s in itertools.islice(phrases._stretches(pa.array(texts)), 3))


def test_quicksort_counts_prefixes():
    rng = np.random.default_rng(0)
    suffixes, times = rng.integers(1, 4, (500, 4)).astype(np.int64), rng.integers(1, 5, 500)
    suffixes[::3, 2:] = 0
    want = Counter()
    for suffix, n in zip(suffixes.tolist(), times.tolist(), strict=True):
        for k in range(1, 5):
            if suffix[k - 1]:
                want[tuple(suffix[:k])] += n
    assert {tuple(p.tolist()): n for p, n in phrases.frequent_prefixes(suffixes, times, 30)} == {p: n for p, n in want.items() if n >= 30}
