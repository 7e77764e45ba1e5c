"""Text operators on small invented documents, against plain Python versions of what they promise."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from strata.llm.components import connected_components
from strata.llm.jobs import ranked_source_weights, tokenizer_file
from strata.llm.mixing import mix_sources
from strata.llm.near_copies import near_copies
from strata.llm.packing import pack, pack_documents, step_groups
from strata.llm.passages import remove_repeats
from strata.llm.token_files import read_document, read_token_files, write_token_files
from strata.llm.tokens import TextEncoder
from strata.llm.words import WORD_PATTERN, split_words, word_hashes

SCHEMA = "doc_id long, text string, source string, size string, id int"  # the last two clash with names used inside


def words(text):
    return re.findall(WORD_PATTERN, text or "")


@pytest.fixture(scope="module")
def rows():
    """Long and short texts, copies, near copies, a shared passage, odd white space, nulls and a repeated row."""
    draw = random.Random(5)
    text = lambda n: " ".join("".join(draw.choice("abcdeé") for _ in range(draw.randint(2, 7))) for _ in range(n))
    long, passage = text(3000), text(60)
    near = long.split()
    near[1500] = "changed"
    texts = [long, long.upper().replace("É", "é"), " ".join(near), text(50) + " " + passage + "\n" + text(9), passage + "  " + text(70),
             None, "", "  \t\n ", "one two", "One  two", "x" * 5000, text(200), text(3), passage]
    out = [(i, t, None if i % 5 == 0 else f"s{i % 3}", "clash", 1) for i, t in enumerate(texts)]
    return out + [out[3]]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def test_near_copies_agree_with_all_pairs(docs, rows):
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    sets = {}
    for i, text, *_ in rows:
        w = words((text or "").translate(lower))
        sets[i] = {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    root = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    got = near_copies(docs).collect()
    assert len(got) == len(rows)
    assert {(r.doc_id, r.n_shingles, r.component_id, r.kept) for r in got} == {(i, len(s), root[i], root[i] == i) for i, s in sets.items()}


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(20, 90)] + [(3, 3), (None, 4)]
    got = dict(map(tuple, connected_components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert got == {i: 100 for i in range(100, 161)} | {i: 7 for i in [7, *range(20, 90)]}


def test_repeated_passages_go_and_the_rest_stays(docs, rows):
    width, seen = 35, {}
    for i, text, *_ in rows:
        w = words(text)
        for k in range(len(w) - width + 1):
            seen[tuple(w[k : k + width])] = seen.get(tuple(w[k : k + width]), 0) + 1
    want = []
    for i, text, *_ in rows:
        w = words(text)
        gone = [any(seen[tuple(w[s : s + width])] > 1 for s in range(max(0, k - width + 1), min(k, len(w) - width) + 1)) for k in range(len(w))]
        want.append((i, len(w), sum(gone), " ".join(x for x, g in zip(w, gone) if not g)))
    got = [(r.doc_id, r.n_words, sum(s.words for s in r.removed), r.kept_text) for r in remove_repeats(docs).collect()]
    assert sorted(got) == sorted(want)


def test_token_files_round_trip(spark, docs, rows, scratch):
    write_token_files(docs, scratch, tokenizer_file(), end_id=2)
    tokenizer, at = Tokenizer.from_file(tokenizer_file()), 0
    read = sorted(map(tuple, read_token_files(spark, scratch).collect()), key=lambda r: r[1])
    for (doc, text, *_), (got, start, n, ids) in zip(sorted(rows, key=lambda r: r[0]), read, strict=True):
        want = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        assert (got, start, n, np.frombuffer(ids, "<u4").tolist()) == (doc, at, len(want), want)
        at += n
    assert [r.id for r in read_document(spark, scratch, 8).collect()] == [8]


def test_token_dictionary_knows_later_text(spark, scratch):
    draw = random.Random(3)
    some = lambda n: " ".join("".join(draw.choices("abcdefghij", k=6)) for _ in range(n))
    shared = some(300)  # stands in every text, but only after its first 10,000 characters
    rows = [(i, some(1600) + " " + " ".join([shared] * 10)) for i in range(60)] + [(100 + i, shared) for i in range(3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    write_token_files(docs.repartition(4), scratch, tokenizer_file(), end_id=2)
    block = spark.read.parquet(f"{scratch}/ids").where("last = 102").first()
    sizes = np.diff([0, *block.ends])[-3:]
    assert (sizes < np.array(block.tokens[-3:])).all()  # under half of the two bytes that a token takes


def test_packing_keeps_every_token_once(docs):
    draw = random.Random(2)
    lengths = [draw.choice([1, 128, 1024, draw.randint(1, 4000)]) for _ in range(300)]
    sequences, cover = pack(lengths), {}
    for sequence in sequences:
        size = sum(n for _, _, n in sequence)
        assert size <= 1024 and size & (size - 1) == 0  # no padding
        for doc, at, n in sequence:
            cover.setdefault(doc, []).append((at, n))
    for doc, length in enumerate(lengths):
        end = 0
        for at, n in sorted(cover[doc]):
            assert at == end
            end += n
        assert end == length
    assert len(step_groups(sequences)) == len(sequences)
    pieces = pack_documents(docs, tokenizer_file(), end_id=0)
    whole = pieces.groupBy("id").agg(F.sum("length").alias("n"), F.max("doc_tokens").alias("each")).collect()
    assert all(r.n == r.each * (2 if r.id == 3 else 1) for r in whole) and len(whole) == 14


def test_mix_comes_near_its_targets(spark):
    draw = random.Random(3)
    rows = [(i, "w " * draw.randint(0, 60), [None, "a", "b", "b", "b", "c"][i % 6]) for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = mix_sources(docs, ranked_source_weights(docs))
    per = mixed.groupBy("doc.source").agg(F.sum(F.col("size") * F.col("copies")).alias("taken"), F.max("target").alias("target"),
                                          F.max("source_size").alias("size"), F.max("copies").alias("most")).collect()
    assert all(abs(r.taken - r.target) < 0.02 * r.target and r.most <= 3 for r in per)
    assert sum(r.target for r in per) == pytest.approx(sum(r["size"] for r in per))
    assert sorted(map(str, mixed.collect())) == sorted(map(str, mixed.collect()))


def test_mix_makes_up_for_documents_that_hold_much_of_their_source(spark):
    draw = random.Random(4)
    sizes = [draw.randint(1, 40) for _ in range(900)] + [2500, 1900, 1300, 700]
    docs = spark.createDataFrame([(i, "ab"[i % 2], n) for i, n in enumerate(sizes)], "doc_id long, source string, size int")
    for seed in range(3):
        mixed = mix_sources(docs, ranked_source_weights(docs), size=F.col("size"), seed=seed)
        taken = F.sum(F.col("size") * F.col("copies")).alias("taken")
        per = mixed.groupBy("doc.source").agg(taken, F.max("target").alias("target"), F.count("*").alias("n")).collect()
        assert sum(r.n for r in per) == len(sizes) and all(abs(r.taken - r.target) < 0.01 * r.target for r in per)


def test_empty_tables(spark, scratch):
    none = spark.createDataFrame([], SCHEMA)
    assert near_copies(none).count() == remove_repeats(none).count() == pack_documents(none, tokenizer_file(), 0).count() == 0
    assert mix_sources(none, ranked_source_weights(none), size=F.lit(1)).count() == 0
    write_token_files(none, scratch, tokenizer_file(), end_id=2)
    assert read_token_files(spark, scratch).count() == 0


def test_encoder_agrees_with_the_tokenizer_on_odd_words():
    plain, own = Tokenizer.from_file(tokenizer_file()), TextEncoder(tokenizer_file())
    # Made-up words of letters, digits, signs, white space and the tokenizer's special token.
    parts = ["a", "the", "'s", "É", "ɏ", "×", "23", " ", " ", " ", "\n", "\x85", ".", "***", "<|endoftext|>", "日本", "Ġ", "_"]
    chosen = random.Random(3)
    texts = ["".join(chosen.choices(parts, k=chosen.randint(0, 9))) for _ in range(3000)]
    for text, ids in zip(texts, own.encode(texts), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == plain.encode(text, add_special_tokens=False).ids


def test_long_words_built_to_share_a_polynomial_hash_differ():
    # The two words swap their letters along a pattern that makes polynomials modulo a power of two agree.
    pattern = [bin(i).count("1") % 2 for i in range(1024)]
    column = pa.array(["".join("ab"[x] for x in pattern), "".join("ba"[x] for x in pattern), "".join("AB"[x] for x in pattern)])
    hashes = word_hashes(split_words(column), lower=True).tolist()
    assert hashes[0] != hashes[1] and hashes[0] == hashes[2]
