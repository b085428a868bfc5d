"""Quality rules, languages, near duplicates, source mixes and packing, on small made-up rows."""

import json
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from runon.llm import jaccard, language, mixing, packing, quality

SCHEMA = "doc_id long, text string, lang string, source string, size string, kept int"


def prose(seed: int, n: int, words: int = 400) -> str:
    """Made-up text of ``n`` words."""
    r = random.Random(seed)
    letters = str.maketrans("0123456789", "abcdefghik")
    return " ".join(f"w{r.randrange(words)}".translate(letters) for _ in range(n))


# Made-up documents with the odd cases: nulls, blanks, one word, a long text, copies and repeated rows.
# The columns `size` and `kept` clash with names that the operators use.
ODD = [
    (0, None, None, None, "a", 1),
    (1, "", "en", "s", None, 2),
    (2, " \n\t ", "en", "s", "b", None),
    (3, "one", "en", None, "b", None),
    (4, prose(1, 300), "en", "s", "b", None),
    (5, prose(1, 300), "fr", "t", "b", None),
    (5, prose(1, 300), "fr", "t", "b", None),
    (6, prose(1, 296) + " a b c d", None, "t", "b", None),
    (7, prose(2, 60_000, 50_000), "en", "t", "b", None),
    (None, prose(1, 298) + " q r", "en", "s", "b", None),
]


@pytest.fixture(scope="module")
def odd_docs(spark):
    return spark.createDataFrame(ODD, SCHEMA).cache()


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


# Quality rules


def plain_measures(text):
    words = [w for w in re.findall(r"[^\x20\x09-\x0D]+", text or "")]
    runs = Counter(zip(words, words[1:], words[2:]))
    covered = {i + k for i in range(len(words) - 2) if runs[tuple(words[i : i + 3])] > 1 for k in range(3)}
    lines = [x for x in (text or "").split("\n") if x.strip(" \t\n\r\v\f")]
    return (
        len(words),
        sum(map(len, words)),
        sum(c in "#*$%&|<>" for c in text or ""),
        len(lines) - len(set(lines)),
        len(covered),
    )


@pytest.mark.parametrize(
    "text",
    [None, "", "a", "a b", "a a a a", "a b c a b c", "é ü x y z", "x\n\nx\n \nx", "# a|b\r\n# a|b\r\n", prose(3, 500, 6)],
)
def test_measures_equal_a_direct_count(text):
    t = quality.Text(text)
    assert tuple(getattr(t, m) for m in quality.MEASURES) == plain_measures(text)


def test_cascade_keeps_the_same_documents_in_any_order(odd_docs):
    planned = quality.plan_cascade(odd_docs)
    assert sorted(r.name for r in planned) == sorted(r.name for r in quality.RULES)
    for cascade in (planned, planned[::-1], quality.RULES):
        kept = [r[0] for r in odd_docs.select(quality.judged("text", cascade).kept).collect()]
        assert kept == [False] * 4 + [True] * 6


def test_rule_that_rejects_most_for_its_cost_comes_first(spark):
    docs = spark.createDataFrame([(prose(k, 80),) for k in range(40)], "text string")
    slow = quality.Rule("slow", lambda t: sum(range(20_000)) > 0)
    useless = quality.Rule("useless", lambda t: False)
    quick = quality.Rule("quick", lambda t: True)
    assert [r.name for r in quality.plan_cascade(docs, (slow, useless, quick))] == ["quick", "slow", "useless"]


@pytest.mark.parametrize(
    "text, rule",
    [
        ("word | " * 100 + prose(1, 60), "symbols"),
        ("\n".join([prose(1, 9), *[prose(k, 9) for k in range(9)], *["thank you"] * 9]), "repeated_lines"),
        (" ".join("AB" + prose(k, 1).upper() for k in range(90)), "shouting"),
        (" ".join(str(k) for k in range(100, 200)), "few_letters"),
    ],
)
def test_each_rule_rejects_what_it_is_for(text, rule):
    assert next(r for r in quality.RULES if r.name == rule).rejects(quality.Text(text))


def test_quality_of_no_documents(no_docs):
    assert no_docs.select(quality.judged("text", quality.plan_cascade(no_docs))).count() == 0


# Languages

# Made-up vocabularies of two languages.
NORTH, SOUTH = "thora skeld vindr hjalm fjord".split(), "lunario palmeta solavia cantoro riviera".split()


@pytest.fixture(scope="module")
def two_languages(spark):
    r = random.Random(5)
    rows = [(" ".join(r.choices(NORTH if k % 2 else SOUTH, k=40)), "no" if k % 2 else "so") for k in range(60)]
    return language.fit_languages(spark.createDataFrame([*rows, (None, "no"), ("x", None)], "text string, lang string"))


def test_one_language_and_a_mixture(two_languages):
    assert [a for a, _ in two_languages.mixture(" ".join(NORTH * 20))[0]] == ["no"]
    found, _ = two_languages.mixture(" ".join(NORTH * 30 + SOUTH * 10))
    assert [a for a, _ in found] == ["no", "so"]
    assert found[0][1] == pytest.approx(0.7, abs=0.1)


def test_undetermined_texts(spark, odd_docs, no_docs, two_languages):
    odd = spark.createDataFrame([(None,), ("",), ("12 34!",), ("é",)], "text string")
    got = [(r[0], r[1]) for r in odd.select(language.languages("text", two_languages).alias("l")).select("l.*").collect()]
    assert got[:3] == [("und", 0.0)] * 3 and got[3][0] in ("no", "so")
    empty = language.fit_languages(no_docs)
    assert {r[0] for r in odd_docs.select(language.languages("text", empty).lang).collect()} == {"und"}


def test_held_out_accuracy(spark, data_root):
    d = str(data_root / "sf0.001")
    truth = spark.read.parquet(f"{d}/documents.parquet").select("doc_id", "lang")
    held = language.document_languages(spark, d).where("held_out").join(truth, "doc_id")
    assert held.where("lang_pred = lang").count() >= 0.97 * held.count() > 0


# Near duplicates


def brute_force_components(rows):
    sets = {}
    for doc, text in rows:
        words = (text or "").encode().lower().split()
        size = min(5, len(words))
        sets[doc] = {tuple(words[i : i + size]) for i in range(len(words) - size + 1)} if size else set()
    lowest = {d: d for d in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= 75 * len(sets[a] | sets[b]) and lowest[b] < lowest[a]:
                    lowest[a], changed = lowest[b], True
    return {d: (len(s), lowest[d]) for d, s in sets.items()}


def test_components_equal_brute_force(spark):
    r = random.Random(9)
    rows = []
    for base in range(12):
        words = prose(base, 120, 5000).split()
        for _ in range(r.randrange(1, 12)):  # copies with more and more edits, so that chains arise
            rows.append((len(rows), " ".join(words)))
            for _ in range(r.randrange(0, 5)):
                words[r.randrange(len(words))] = f"edit{r.random()}"
    shared = prose(99, 60, 5000)  # a passage that many otherwise different documents quote
    rows += [(len(rows) + k, f"{shared} {prose(200 + k, 40, 5000)}") for k in range(30)]
    original = prose(98, 120, 5000).split()
    rows.append((len(rows), " ".join(original)))
    for k in range(40):  # edited copies that link with the original alone
        words = list(original)
        for at in (10, 50, 90):
            words[at + k % 20] = f"own{k}"
        rows.append((len(rows), " ".join(words)))
    passage = prose(97, 84, 5000)  # so widely quoted that only the rest of a document is looked up
    rows += [(len(rows) + k, f"{passage} {prose(300 + k, 100, 5000)}") for k in range(12)]
    quoting = f"{passage} {prose(96, 20, 5000)}"
    rows += [(900, quoting), (901, f"{quoting} {prose(95, 30, 5000)}")]
    for k in range(8):  # 7 and 8 words, with three of four shingles in common
        short = prose(400 + k, 8, 5000)
        rows += [(910 + 2 * k, short), (911 + 2 * k, short.split(" ", 1)[1] if k % 2 else short.rsplit(" ", 1)[0])]
    rows += [(1000, "A b"), (1001, "a B"), (1002, "a b c"), (1003, None), (1004, " "), (1005, "a")]
    r.shuffle(rows)
    got = jaccard.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {x.doc_id: (x.n_shingles, x.component_id) for x in got} == brute_force_components(rows)


def test_near_duplicates_of_odd_documents(odd_docs, no_docs):
    got = sorted((r.doc_id if r.doc_id is not None else 99, r.component_id) for r in jaccard.near_duplicates(odd_docs).collect())
    assert got == [(0, 0), (1, 1), (2, 2), (3, 3), (4, 4), (5, 4), (5, 4), (6, 4), (7, 7), (99, 4)]
    assert jaccard.near_duplicates(no_docs).count() == 0


# Mixing


def test_capped_targets():
    assert mixing.capped_targets([100, 100, 100], [5, 2, 1], 450, 2).tolist() == [200, pytest.approx(500 / 3), pytest.approx(250 / 3)]
    assert mixing.capped_targets([10, 0], [1, 1], 15, 1).tolist() == [10, 0]
    assert mixing.capped_targets([], [], 0, 2).tolist() == []


def test_splitting_tree_deals_every_block_once():
    quotas = np.array([1000, 0, 37, 4])
    dealt = mixing.split_quotas(quotas, 13, seed=3)
    assert (dealt.sum(axis=0) == quotas).all() and (dealt >= 0).all()
    assert np.ptp(dealt.sum(axis=1)) <= 1
    assert (dealt == mixing.split_quotas(quotas, 13, seed=3)).all()


def test_blocks_of_a_huge_corpus_can_be_drawn():
    targets = [3e15, 2e15, 7.0, 0.0]
    words, quotas = mixing.block_quotas(targets)
    assert all(q * words >= t for q, t in zip(quotas, targets)) and quotas.sum() < 10**9
    assert (mixing.split_quotas(quotas, 100, seed=1).sum(axis=0) == quotas).all()
    assert mixing.block_quotas([5000.0])[1].tolist() == [2]


def test_mix_meets_targets_and_repeats(spark, odd_docs, no_docs):
    rows = [(k, prose(k, 20 + k % 90), ["a", "b", None][k % 3]) for k in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = mixing.mix(docs)
    got = mixed.groupBy("row.source").agg(F.sum("taken").alias("taken"), F.first("target").alias("target")).collect()
    assert all(abs(r.taken - r.target) <= 1 for r in got)
    assert mixed.where("taken > 2 * size OR taken < 0").count() == 0
    again = mixing.mix(docs.repartition(5))
    key = lambda df: sorted((r[0], r[1], str(r[2])) for r in df.select("row.doc_id", "taken", "draws").collect())
    assert key(mixed) == key(again)
    assert mixing.mixed_rows(mixing.mix(odd_docs)).columns == odd_docs.columns
    assert mixing.mixed_rows(mixing.mix(odd_docs)).where("text IS NULL").count() == 0
    assert mixing.mix(no_docs).count() == 0


def test_a_task_of_the_mix_needs_one_python_worker(spark):
    docs = spark.createDataFrame([(k, prose(k, 20), "a") for k in range(5)], "doc_id long, text string, source string")
    plan = mixing.mixed_rows(mixing.mix(docs))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1


# Packing


def test_two_replace_the_smallest_where_they_fit_better():
    counts = np.zeros(11, dtype=int)
    counts[[6, 3, 2]] = 1, 1, 2
    assert packing.best_two_fit(counts, 10) == [(1, [6, 2, 2]), (1, [3])]


def test_bins_hold_each_piece_once_and_fit():
    r = np.random.default_rng(1)
    for capacity in (1, 7, 100, 2048):
        counts = np.bincount(r.integers(1, capacity + 1, 3000), minlength=capacity + 1)
        held = np.zeros_like(counts)
        bins = packing.best_two_fit(counts, capacity)
        for repeats, lengths in bins:
            assert sum(lengths) <= capacity
            np.add.at(held, lengths, repeats)
        assert (held == counts).all()
        total = (np.arange(capacity + 1) * counts).sum()
        assert sum(n for n, _ in bins) <= 1.03 * total / capacity + 1 or capacity < 8


def test_token_ids_equal_the_tokenizer_library():
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    whole = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    whole.encode_special_tokens = True
    path = os.path.join(folder, packing.VOCABULARY)
    r = random.Random(2)
    odd = ["", " ", "  a", "a  b   c ", "\n \n\t x\n", "it's we'll <|endoftext|>", "é ü  ß 12 3.4", "日本 語\r\n"]
    odd += ["".join(r.choices(" \n\t ab1.'é", k=60)) for _ in range(200)]
    for text in odd:
        assert np.frombuffer(packing.token_ids(text, path), "<u4").tolist() == whole.encode(text, add_special_tokens=False).ids, json.dumps(text)


def test_packed_documents_round_trip(odd_docs, no_docs):
    pieces = packing.token_pieces(odd_docs)
    packed = packing.pack(pieces)
    rows = packed.toPandas().sort_values(["sequence_id", "offset"])
    assert len(rows) == pieces.count()
    for _, own in rows.groupby("sequence_id"):
        assert own["offset"].tolist() == [0, *own["length"].cumsum()[:-1]] and own["length"].sum() <= packing.CAPACITY
    long = rows[rows["doc_id"] == 7].sort_values("piece")
    assert set(long["length"][1:]) == {packing.CAPACITY}
    assert b"".join(long["ids"]) == packing.token_ids(ODD[8][1], os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY)) + bytes(4)
    sequences = packing.packed_sequences(packed).toPandas()
    assert (sequences["ids"].map(len) == 4 * sequences["n_tokens"]).all()
    assert packing.pack(packing.token_pieces(no_docs)).count() == 0


def test_numbered_pieces_get_places_without_moving(spark, tmp_path):
    texts = [(k % 250, "word " * (k % 7) if k % 50 else "long " * 5000) for k in range(500)]  # all rows come twice
    docs = spark.createDataFrame(texts, "doc_id long, text string").repartition(5)
    packing.token_pieces(docs, id_type="<u2", numbered=True).write.parquet(str(tmp_path / "pieces"))
    pieces = spark.read.parquet(str(tmp_path / "pieces"))
    packed = packing.pack(pieces)
    kept = ["doc_id", "piece", "start", "length", "ids"]
    assert packed.columns == [*kept, "sequence_id", "offset"]
    where = lambda df: sorted(map(tuple, df.select(*kept, F.spark_partition_id()).collect()))
    assert len({r[-1] for r in where(pieces)}) == 5 and where(packed) == where(pieces)
    rows = packed.toPandas().sort_values(["sequence_id", "offset"])
    for _, own in rows.groupby("sequence_id"):
        assert own["offset"].tolist() == [0, *own["length"].cumsum()[:-1]] and own["length"].sum() <= packing.CAPACITY
    plain = packing.pack(packing.token_pieces(docs))
    assert rows["sequence_id"].nunique() == plain.select("sequence_id").distinct().count()
