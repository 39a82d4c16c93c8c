import random
import sys

import numpy as np
import tiktoken

from noteflow.llm import bpe
from tests.llm.helpers import corpus, frame

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def library():
    own = bpe.Encoder(bpe.default_ranks())
    return tiktoken.Encoding("t", pat_str=PATTERN, mergeable_ranks=own.ranks, special_tokens={})


def test_same_ids_as_the_library_and_back(spark):
    rows = corpus()
    other = library()
    ranks = bpe.default_ranks()
    tokens = bpe.encode(frame(spark, rows), ranks)
    both = bpe.encode(frame(spark, rows), ranks, decoded=True)
    for r in bpe.decode(tokens, ranks).collect() + both.collect():
        data = (r["text"] or "").encode()
        assert r["token_ids"] == other.encode_ordinary(r["text"] or "")
        assert bytes(r["decoded"]) == data
        assert r["token_ends"][-1:] == ([len(data)] if data else [])
    assert bpe.encode(frame(spark, []), ranks).count() == 0


def test_pieces_of_awkward_texts():
    rng = random.Random(3)
    other, own = library(), bpe.Encoder(bpe.default_ranks())
    signs = ["'", "'s", "'re", "'ll", "'T", " ", "  ", "\n", "\t", " ", "a", "Zé", "7", "²", "!", "''",
             "漢", "\U0001f600", "́", "\x00", "​", "\x1c", "\x85", "l", "e"]
    texts = ["".join(rng.choice(signs) for _ in range(rng.randint(0, 30))) for _ in range(4000)]
    texts += ["b" * 5000 + "!?" * 900, "'s", "x" + " " * 700 + "y"]
    texts += ["a" + "".join(chr(rng.choice([rng.randrange(0xD800), rng.randrange(0xE000, sys.maxunicode)]))
                            + rng.choice(["a", " ", "1", "."]) for _ in range(30)) for _ in range(300)]
    ids, counts = own.encode(texts)
    assert own.decode(ids).tobytes() == "".join(texts).encode()
    each = np.split(ids, np.cumsum(counts)[:-1])
    wrong = [t for t, found in zip(texts, each) if found.tolist() != other.encode_ordinary(t)]
    assert not wrong, (len(wrong), wrong[:3])
