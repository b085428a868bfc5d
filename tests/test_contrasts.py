"""Tests of pairs of conditions from count tables with known effects."""

import os

import numpy as np
import pytest

from runon.plans import contrasts
from runon.plans.analysis import CONTROL
from runon.sources.counts import read_counts

A, B, C = "Dex_TNF_10min", "Dex_TNF_30min", CONTROL
SAMPLES = [f"NSM000000{k}{i}_{c}_rep{i}" for k, c in enumerate((A, B, C)) for i in (1, 2, 3)]
EFFECTS = {A: 2.0, B: 0.5, C: 1.0}  # of every third gene


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    """Made-up counts of 90 genes; samples differ in depth up to fourfold, and each table orders them anew."""
    r = np.random.default_rng(3)
    depth = {s: r.uniform(0.5, 2) for s in SAMPLES}
    root = tmp_path_factory.mktemp("counts")

    def write(name, keys, rows, mean):
        order = list(r.permutation(SAMPLES))
        lines = ["\t".join([*keys, *order])]
        lines += ["\t".join([*map(str, row), *(str(r.poisson(mean(k, s) * depth[s])) for s in order)]) for k, row in enumerate(rows)]
        (root / name).write_text("\n".join(lines) + "\n")

    genes = [("chr1", 1000 * k, 1000 * k + 900, f"G{k}", ".", "+") for k in range(90)]
    write("deserts", "abc", [("chr1", 10**7, 2 * 10**7)], lambda k, s: 10)
    write("long_gene_ends", "abcdef", genes[:20], lambda k, s: 900)
    effect = {s: next(e for c, e in EFFECTS.items() if c in s) for s in SAMPLES}
    write("filtered_bodies", "abcdef", genes, lambda k, s: (50 + 20 * k) * (effect[s] if k % 3 == 0 else 1))
    return str(root)


def test_all_pairs_of_one_fit(spark, folder):
    got = {(r.case_condition, r.control_condition, r.gene_id): r for r in contrasts.compare_count_files(spark, folder).collect()}
    assert {k[:2] for k in got} == {(A, C), (B, C), (B, A)} and len(got) == 270
    for k in range(90):
        ac, bc, ba = (got[pair + (f"G{k}",)] for pair in ((A, C), (B, C), (B, A)))
        assert abs(ba.log2_fold_change + ac.log2_fold_change - bc.log2_fold_change) < 1e-9
        assert ac.base_mean == bc.base_mean == ba.base_mean and ac.dispersion == ba.dispersion
        for row, want in ((ac, 1), (bc, -1), (ba, -2)):
            assert abs(row.log2_fold_change - (want if k % 3 == 0 else 0)) < 6 * row.lfc_se + 0.05
    assert all(got[B, A, f"G{k}"].padj < 0.01 for k in range(30, 90, 3))


def test_chosen_pairs_and_samples(spark, folder, tmp_path):
    got = contrasts.compare_count_files(spark, folder, exclude=[SAMPLES[0], "none"], pairs=[(C, A), (A, C)])
    rows = {(r.case_condition, r.gene_id): r for r in got.collect()}
    assert len(rows) == 180
    assert all(abs(rows[A, f"G{k}"].stat + rows[C, f"G{k}"].stat) < 1e-9 for k in range(90))
    contrasts.write_contrasts(got, str(tmp_path / "out"))
    summary = spark.read.parquet(str(tmp_path / "out" / "regulation_summary")).collect()
    assert {(r.case_condition, r.n_up >= 20, r.n_down >= 20) for r in summary} == {(A, True, False), (C, False, True)}
    with pytest.raises(ValueError, match="no sample has the condition x"):
        contrasts.compare_count_files(spark, folder, pairs=[("x", C)])


def test_table_without_header(spark, folder, tmp_path):
    path = os.path.join(folder, "deserts")
    header, *lines = open(path).read().splitlines()
    (tmp_path / "bare").write_text("\n".join(lines))
    keys = ("chrom", "start", "end")
    bare = read_counts(spark, str(tmp_path / "bare"), keys, header.split("\t")[3:])
    assert sorted(bare.collect()) == sorted(read_counts(spark, path, keys).collect())
    with pytest.raises(ValueError):
        read_counts(spark, str(tmp_path / "bare"), keys, ["a"])
