"""Byte-level BPE, token alignment and spelling variants against brute force, odd rows included.

All texts and words here are made up for the tests.
"""

import os
import random
from collections import Counter

import pytest
import tiktoken
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from peloton.llm import alignment, byte_bpe, spelling

FOLDER = os.environ.get("TOKENIZER_DIR", "")
RANKS, BYTES, PIECES = (os.path.join(FOLDER, name) for name in
                        ("byte_bpe_multi_50k.tiktoken", "byte_bpe_50k.json", "piece_bpe_32k.model"))
needs_tokenizers = pytest.mark.skipif(not os.path.exists(RANKS), reason="TOKENIZER_DIR holds no tokenizers")
ODD = [None, "", " ", "  a", "a \n b", "▁x ▁", "<s> x</s><|endoftext|>", "日本 語😀", "it's  's\xa0b\x1c c\x85 d",
       "w" * 3000, " " * 300, "word after word " * 500]


def documents(spark, seed=5):
    """Odd and random texts with ids, a repeated row, a row without an id and columns that clash with results."""
    rng = random.Random(seed)
    texts = ODD + ["".join(rng.choice(" ab.é\n1😀'Z") for _ in range(rng.randrange(60))) for _ in range(150)]
    rows = [*enumerate(texts), (0, texts[0]), (5, texts[5]), (None, "no id")]
    return spark.createDataFrame([(i, t, 1, 2) for i, t in rows], "doc_id long, text string, ids int, _row int")


@needs_tokenizers
def test_byte_bpe_gives_the_ids_of_tiktoken_and_decodes_to_the_text(spark):
    docs = documents(spark)
    own = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=byte_bpe.read_ranks(RANKS),
                            special_tokens={})
    found = byte_bpe.decode(byte_bpe.encode(docs, RANKS), RANKS).collect()
    wanted = [(r.doc_id, own.encode_ordinary(r.text or ""), (r.text or "").encode()) for r in docs.collect()]
    assert sorted(map(str, wanted)) == sorted(str((r.doc_id, r.ids, bytes(r.data))) for r in found)
    assert byte_bpe.decode(byte_bpe.encode(docs.limit(0), RANKS), RANKS).count() == 0


def test_merges_take_the_lowest_rank_and_the_leftmost_of_equals():
    ranks = {bytes([b]): b for b in range(256)} | {b"ab": 256, b"aa": 257, b"aab": 258, b"abab": 259}
    short = dict(byte_bpe.ShortPieces(ranks).merge([b"aaab", b"ababab", b"aaaaa"]))
    for piece, ids in ((b"aaab", [257, 256]), (b"ababab", [259, 256]), (b"aaaaa", [257, 257, 97])):
        assert byte_bpe.merge(piece, ranks) == ids
        assert memoryview(short[piece]).cast("i").tolist() == ids


def spans(tokens):
    ends = [sum(map(len, tokens[:i + 1])) for i in range(len(tokens))]
    return list(zip([0, *ends], ends))


def brute_alignment(text, a_tokenizer, b_tokenizer):
    """Token counts, groups and links of one text, comparing every token with every other."""
    raw = (" " + (text or "")).encode()
    encoded = a_tokenizer.encode(" " + (text or ""), add_special_tokens=False)
    a_ids, b_ids = encoded.ids, b_tokenizer.encode(text or "")
    cuts = [len((" " + (text or ""))[:end].encode()) for _, end in encoded.offsets]
    byte_of = {c: bytes([i]) for i, c in enumerate(byte_characters())}
    a = [b"".join(byte_of[c] for c in a_tokenizer.id_to_token(i)) for i in a_ids]
    b = [bytes([int(p[3:5], 16)]) if b_tokenizer.is_byte(i) else p.replace("▁", " ").encode()
         for i, p in zip(b_ids, b_tokenizer.id_to_piece(b_ids))]
    assert not cuts or cuts[-1] == len(raw)
    if not text or b"".join(a) != raw or b"".join(b) != raw:
        return 0, 0, 0, 0, "", Counter()
    a, b = [*zip(a_ids, spans(a))], [*zip(b_ids, spans(b))]
    links = Counter((i, j) for i, (x, y) in a for j, (u, v) in b if x < v and u < y)
    ends = sorted({y for _, (_, y) in a} & {v for _, (_, v) in b})
    groups = ["|".join(",".join(str(i) for i, (x, _) in side if low <= x < high) for side in (a, b))
              for low, high in zip([0, *ends], ends)]
    return len(a), len(b), len(ends), links.total(), ";".join(groups), links


def byte_characters():
    """The character for each byte in byte-level vocabularies: printable Latin-1 ones stay, others follow from U+0100."""
    own, out, spare = {*range(33, 127), *range(161, 173), *range(174, 256)}, [], 256
    for byte in range(256):
        out.append(chr(byte if byte in own else spare))
        spare += byte not in own
    return out


@needs_tokenizers
@pytest.mark.parametrize("broadcast_rows", [1_000_000, 40, 0])
def test_alignment_equals_brute_force(spark, broadcast_rows):
    docs = documents(spark).where("text is null or length(text) < 1000")
    a_tokenizer, b_tokenizer = Tokenizer.from_file(BYTES), SentencePieceProcessor(model_file=PIECES)
    a_tokenizer.encode_special_tokens = True
    wanted = [(r.doc_id, *brute_alignment(r.text, a_tokenizer, b_tokenizer)) for r in docs.collect()]
    total = sum((row[-1] for row in wanted), Counter())
    highest = Counter()
    for (_, b), n in total.items():
        highest[b] = max(highest[b], n)
    wanted = [(*row[:-1], sum(n for pair, n in row[-1].items() if total[pair] == highest[pair[1]]),
               sum(n * total[pair] for pair, n in row[-1].items())) for row in wanted]
    found = alignment.score_links(alignment.align(docs, BYTES, PIECES), broadcast_rows=broadcast_rows)
    assert sorted(map(str, wanted)) == sorted(str(tuple(r)) for r in found.collect())


@needs_tokenizers
def test_alignment_of_no_documents(spark):
    assert alignment.score_links(alignment.align(documents(spark).limit(0), BYTES, PIECES)).count() == 0


def one_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


@pytest.mark.parametrize("unit_words", [8192, 20])
def test_spelling_variants_equal_brute_force(spark, unit_words):
    rng = random.Random(3)
    words = {"".join(rng.choice("abcé") for _ in range(rng.randrange(2, 8))): int(10 ** rng.uniform(0, 5))
             for _ in range(500)}
    words |= {"aaaaaaa": 3, "aaaaaaaa": 50, "aaaaaaaaa": 900}
    near = {a: [b for b in words if one_apart(a, b)] for a in words}
    best = {a: min(near[a], key=lambda b: (-words[b], b), default=None) for a in words}
    form = {a: b if b and words[b] >= 10 * words[a] else None for a, b in best.items()}

    def root(word):
        return root(form[word]) if form[word] else word

    wanted = [(a, form[a], root(a), n, len(near[a]), words.get(form[a])) for a, n in words.items()]
    table = spark.createDataFrame([*words.items(), (None, 9)], "word string, n long").withColumn("half", F.lit(1))
    found = spelling.spelling_variants(table, unit_words=unit_words).collect()
    assert sorted(map(str, wanted)) == sorted(str(tuple(r)) for r in found)
    assert spelling.spelling_variants(table.limit(0)).count() == 0


def test_words_are_counted_over_all_texts(spark):
    texts = ["Bicycle bicycle, bicycles", "BICYCLEÉs x", None, "", "bicycles2bicycles short short"]
    found = spelling.word_counts(spark.createDataFrame([(t,) for t in texts], "text string"))
    assert {tuple(r) for r in found.collect()} == {("bicycle", 2), ("bicycles", 3)}
