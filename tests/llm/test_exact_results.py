"""Token ids, near-duplicate groups and text counts held against the plain definition."""

import itertools
import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer, normalizers

from fundlake.llm.near_dedup import near_duplicates, parity
from fundlake.llm.quality_rules import quality_verdicts
from fundlake.llm.token_files import TextEncoder, packed_tokens

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_token_files_hold_the_ids_of_the_library(spark):
    texts = ["see <|endoftext|> here", "<|endoftext|>", "a<|endoftext|>  b\n<|endoftext|>\n", "one  two\r\nthree é 　 x y", " \n", None, "日本語 " * 50, "x" * 999 + " <|endof"]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    library, start = Tokenizer.from_file(TOKENIZER), 0
    for row in packed_tokens(table, TOKENIZER).orderBy("doc_id").collect():
        ids = np.array([*library.encode(texts[row.doc_id] or "", add_special_tokens=False).ids, 2], "<u4")
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_forgotten_pieces_are_encoded_again(monkeypatch):
    monkeypatch.setattr("fundlake.llm.token_files._REMEMBERED", 20)
    encoder, library, rng = TextEncoder(TOKENIZER), Tokenizer.from_file(TOKENIZER), random.Random(1)
    for _ in range(30):
        text = "".join(rng.choice([" ", "  ", "\n", ""]) + rng.choice("abcdefg") * rng.randrange(9) for _ in range(40))
        assert np.frombuffer(encoder.encode([text])[0], "<u4").tolist() == library.encode(text, add_special_tokens=False).ids


def test_new_pieces_are_encoded_together():
    encoder, text = TextEncoder(TOKENIZER), " ".join(f"w{k}\u00a0 x{k}  y{k}" for k in range(500))
    library, given = encoder.tokenizer, []

    class Counted:
        def encode_batch_fast(self, texts, **options):
            given.extend(texts)
            return library.encode_batch_fast(texts, **options)

    encoder.tokenizer = Counted()
    assert np.frombuffer(encoder.encode([text])[0], "<u4").tolist() == library.encode(text, add_special_tokens=False).ids
    assert len(given) < 5


def test_tokenizers_that_change_the_text(tmp_path):
    library = Tokenizer.from_file(TOKENIZER)
    library.normalizer = normalizers.Replace("oo", "u")
    library.save(f"{tmp_path}/tokenizer.json")
    text = "look at the good book, or not"
    found = TextEncoder(f"{tmp_path}/tokenizer.json").encode([text, "", text[4:]])
    assert [np.frombuffer(ids, "<u4").tolist() for ids in found] == [library.encode(t, add_special_tokens=False).ids for t in (text, "", text[4:])]


def test_second_signatures_never_differ_more_than_sets():
    rng = np.random.default_rng(3)
    for size in (0, 1, 50, 5000):
        a = np.unique(rng.integers(0, 1 << 63, size, np.uint64))
        b = np.concatenate([a[size // 3:], rng.integers(0, 1 << 63, size // 5, np.uint64)])
        differing = sum(int(x).bit_count() for x in parity(a) ^ parity(b))
        assert differing <= len(np.setxor1d(a, b)) and (size < 50 or differing > 0)


@pytest.mark.parametrize("block", [16, 4096])
def test_a_large_group_of_half_similar_texts(spark, monkeypatch, block):
    """Copies that each change some words: only some pairs reach the threshold, so no single centre links them all."""
    monkeypatch.setattr("fundlake.llm.near_dedup.BLOCK", block)
    rng = random.Random(2)
    base = [f"word{k}" for k in range(120)]
    texts = [" ".join(f"new{rng.random()}" if rng.random() < 0.025 else w for w in base) for _ in range(150)]
    found = {r.doc_id: r.component_id for r in near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")).collect()}
    sets = [{tuple(t.split()[k:k + 5]) for k in range(116)} for t in texts]
    names = list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) and names[a] != names[b]:
            low, high = sorted((names[a], names[b]))
            names = [low if n == high else n for n in names]
    assert [found[k] for k in range(len(texts))] == names


def test_each_text_is_counted_once(spark):
    docs = spark.createDataFrame([(1, "a b", "en", "s")], "doc_id int, text string, lang string, source string")
    plan = quality_verdicts(docs).filter("kept").select("doc.*")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1
