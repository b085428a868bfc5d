"""Token ids by the merge automaton, against the library whose vocabulary it reads."""

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from runon.llm import subwords


@pytest.fixture(scope="module")
def library():
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], subwords.VOCABULARY))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def test_small_merges():
    letters = subwords.byte_letters()
    merges = [("a", "a"), ("a", "b."), ("aa", "ab."), ("b", "a")]
    tokens = [*letters, *(c + "." for c in letters), *(u + v for u, v in merges)]
    encode = subwords.MergeAutomaton({t: k for k, t in enumerate(tokens)}, merges, ".").encode
    assert [tokens[k] for k in encode("aaaab")] == ["aa", "aa", "b."]
    assert [tokens[k] for k in encode("aab")] == ["aa", "b."]  # so the third merge never happens
    assert [tokens[k] for k in encode("baab")] == ["b", "aa", "b."]
    assert [tokens[k] for k in encode("bab")] == ["b", "ab."]
    assert encode("") == []
    with pytest.raises(ValueError):
        subwords.MergeAutomaton({t: k for k, t in enumerate(tokens)}, merges[::-1], ".")


def test_same_ids_and_text_as_the_library(spark, library):
    r = random.Random(0)
    # Made-up texts, with strings that imitate special tokens.
    texts = [None, "", " \n", "<|endoftext|>", "a<|startoftext|>B <|endoftext", "ΑΣ ΣΑΣ İstanbul ﬁ", "é é I'LL 'S it's 12³"]
    texts += ["՘a ₏b Ƛx", "\x1c\x85 x y", "東京都に行く" * 50, "=" * 777, "a" * 3001, "🙂👩‍👩‍👧" * 9, texts[4]]
    texts += [" ".join("".join(r.choices("aabeehillnoorrsttuwxz'", k=r.randrange(1, 20))) for _ in range(400)) for _ in range(20)]
    rows = [(k, t, "x") for k, t in enumerate(texts)] + [(None, "no id", "x"), (3, texts[3], "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    got = subwords.decode(subwords.encode(docs)).collect()
    assert len(got) == len(rows)
    for row in got:
        want = library.encode("no id" if row.doc_id is None else texts[row.doc_id] or "", add_special_tokens=False).ids
        assert np.frombuffer(row.ids, "<u4").tolist() == want
        assert row.text == library.decode(want, skip_special_tokens=False)
    assert subwords.encode(docs.where("false")).count() == 0
