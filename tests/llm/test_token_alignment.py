"""Token alignment of made-up texts against a plain version that links every occurrence."""

import hashlib
import os
from collections import Counter
from itertools import accumulate

import sentencepiece
from tokenizers import Tokenizer

from embag.llm import token_alignment as alignment

FILES = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in (alignment.BYTE_FILE, alignment.PIECE_FILE)]
TEXTS = [None, "", " ", "Hello, world! It's 12345 o'clock.", "  two  spaces\n\n and\tlines ", "naïve 漢字 \U0001f600 é", "▁ marker", "a ▁b",
         "<|endoftext|> <s> <unk>", "Hello, world! It's 12345 o'clock.", "x" * 3000, "Ünïcödé " * 50, "unbelievable antidisestablishmentarianism"]


def plain(texts):
    """Every contract column by hand; links one occurrence at a time."""
    first = Tokenizer.from_file(FILES[0])
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=FILES[1])
    letters = alignment.byte_letters()
    aligned = []
    for text in texts:
        groups = []
        if text:
            a, b = first.encode(" " + text, add_special_tokens=False).ids, second.encode(text)
            spelled = [[bytes(letters[c] for c in first.id_to_token(i)) for i in a],
                       [bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode() for i, p in ((i, second.id_to_piece(i)) for i in b)]]
            if all(b"".join(s) == (" " + text).encode() for s in spelled):
                ends = [list(accumulate(map(len, s))) for s in spelled]
                shared = sorted(set(ends[0]) & set(ends[1]))
                for low, high in zip([0, *shared], shared, strict=False):
                    groups.append(tuple([i for i, e in zip(ids, own, strict=True) if low < e <= high] for ids, own in zip((a, b), ends, strict=True)))
        aligned.append(groups)
    links = [Counter((i, j) for own, other in groups for i in own for j in other) for groups in aligned]
    counts = Counter(pair for own in links for pair in own)
    most = {}
    for (i, _), n in counts.items():
        most[i] = max(most.get(i, 0), n)
    for groups, own in zip(aligned, links, strict=True):
        spelled = ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in groups)
        yield (sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups), own.total(), sum(n for p, n in own.items() if counts[p] == most[p[0]]),
               sum(n * counts[p] for p, n in own.items()), hashlib.sha256(spelled.encode()).hexdigest() if groups else "")


def test_alignment_equals_the_plain_version(spark, monkeypatch):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, pairs string").repartition(3)
    expected = {i: row for i, row in enumerate(plain(TEXTS))}
    assert {r[0]: tuple(r)[1:] for r in alignment.align_corpus(docs, *FILES).collect()} == expected
    # The same with few pairs sent to the tasks and the others joined.
    aligned = alignment.align_texts(docs, *FILES)
    judged = alignment.add_pair_scores(aligned, alignment.pair_counts(aligned), shared=20)
    assert {r[0]: tuple(r)[1:] for r in judged.collect()} == expected
    assert alignment.align_corpus(docs.limit(0), *FILES).count() == 0


def test_windows_are_remembered():
    aligner = alignment.Aligner(*FILES)
    ids = aligner.tokenise(["one two one two"])[0]
    places = aligner.windows(*map(alignment.np.array, ids))[1]
    assert places[0] == places[2] and places[1] == places[3] and len(aligner.known) == 2


def test_long_groups_link_distinct_tokens(monkeypatch):
    aligner = alignment.Aligner(*FILES)
    narrow = aligner.windows(*map(alignment.np.array, aligner.tokenise(["漢字" * 40])[0]))[1]
    expected = [x[narrow[0]] for x in (aligner.groups, aligner.links)], dict(zip(aligner.pairs.tolist(), aligner.times.tolist(), strict=True))
    monkeypatch.setattr(alignment, "WIDE", 1)
    aligner._forget()
    wide = aligner.windows(*map(alignment.np.array, aligner.tokenise(["漢字" * 40])[0]))[1]
    assert ([x[wide[0]] for x in (aligner.groups, aligner.links)], dict(zip(aligner.pairs.tolist(), aligner.times.tolist(), strict=True))) == expected
