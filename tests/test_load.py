"""Raw files of every kind become the study's tables."""

import gzip

import pytest

from runon.plans import load
from runon.sources import bed, fasta, fastq, runs
from runon.sources.tables import read_table


def rows(df, *columns):
    return sorted(tuple(r) for r in df.select(*columns).collect())


def test_fasta_in_blocks_equals_the_text(spark, tmp_path, monkeypatch):
    # Made-up sequences, with lines of different lengths.
    contigs = {"chr2": "acgtN" * 9001, "chr1": "G" * 10_000, "tiny": "A", "chrM": "ACCGGT" * 5000}
    text = "".join(f">{n} some text\n" + "".join(s[k : k + w] + "\n" for k in range(0, len(s), w)) for w, (n, s) in zip((61, 100, 5, 7), contigs.items()))
    (tmp_path / "a b+c.fa").write_text(text)
    (tmp_path / "odd.fasta.gz").write_bytes(gzip.compress(b"ACGT\n>\nAC\n>empty\n>last\r\nAC\r\nGT"))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "9000")
    try:
        got = fasta.read_fasta(spark, str(tmp_path)).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    for name, seq in contigs.items():
        own = sorted((r.offset, r.seq) for r in got if r.contig == name)
        assert [o for o, _ in own] == list(range(0, len(seq), fasta.CHUNK))
        assert "".join(s for _, s in own) == seq
    odd = {r.contig: (r.seq, r.problem is None) for r in got if r.path == "odd.fasta.gz"}
    assert odd == {None: ("ACGT", False), "": ("AC", False), "empty": ("", False), "last": ("ACGT", True)}
    assert {r.path for r in got} == {"a b+c.fa", "odd.fasta.gz"}


def test_plain_and_packed_reads_are_equal(spark, tmp_path, monkeypatch):
    # Made-up reads, whose qualities may begin with '@' or be as short as nothing.
    monkeypatch.setattr(fastq, "RECORDS_AT_ONCE", 1_000_000)
    reads = [(f"@R.{k} x", "ACGTN"[: k % 5], "@+I>"[: k % 4]) for k in range(3000)]
    text = "".join(f"{h}\n{s}\n+\n{q}\n" for h, s, q in reads)
    (tmp_path / "plain.fastq").write_text(text)
    (tmp_path / "x").mkdir()
    (tmp_path / "x" / "packed.fq.gz").write_bytes(gzip.compress(text.encode()))
    (tmp_path / "cut.fastq").write_text("@a\nAC\n+\nII\nb\nAC\n+\nII\n@c\nAC\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "5000")
    try:
        got = fastq.read_fastq(spark, str(tmp_path)).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    for path in ("plain.fastq", "x/packed.fq.gz"):
        own = sorted((r.record_no, (r.header, r.seq, r.qual)) for r in got if r.path == path and r.problem is None)
        assert own == list(enumerate(reads))
    cut = {r.record_no: r.problem for r in got if r.path == "cut.fastq"}
    assert cut[0] is None and "begin with @" in cut[1] and "incomplete" in cut[2]


def test_intervals_and_runs(spark, tmp_path):
    (tmp_path / "m.bed").write_text("track name=x\n#c\nchr1\t5\t9\tlow map\t.\t+\nchr1\t0\t0\nchr1\t9\t5\nchr1\tx\t5\n\n")
    got = bed.read_bed(spark, str(tmp_path))
    assert rows(got.where("problem IS NULL"), *bed.BED6) == [("chr1", 0, 0, None, None, None), ("chr1", 5, 9, "low map", None, "+")]
    assert got.where("problem LIKE 'no valid interval: chr1%'").count() == 2
    (tmp_path / "r.csv").write_text(
        'bases,run,sample_title,release_date,more\n12,R1," a ""b"", µ\nc ",2026-03-17 00:00:00,x\n,R2,"",,\nmany,R3,t,,\n5,,t,,\n', encoding="utf-8"
    )
    got = runs.read_run_table(spark, str(tmp_path))
    good = {r.run: r for r in got.where("problem IS NULL").collect()}
    assert good["R1"].sample_title == ' a "b", µ\nc ' and good["R1"].bases == 12 and good["R1"].release_date.month == 3
    assert good["R2"].sample_title == "" and good["R2"].bases is None and good["R2"].organism is None
    assert rows(got.where("problem IS NOT NULL"), "problem") == [("bases of R3: many",), ("line without run",)]


def test_load_reports_files_and_problems(spark, tmp_path):
    raw, study = tmp_path / "raw", tmp_path / "study"
    (raw / "ref").mkdir(parents=True)
    (raw / "ref" / "genome.fa").write_text(">chr1\nACGT\nAC\n>chr2\nA\n")
    (raw / "a.gtf").write_text('#!x\nchr1\ts\tgene\t2\t5\t.\t+\t.\tgene_id "G # 1";\nchr1\ts\tgene\t2\n')
    (raw / "S_1.sam").write_text("@HD\tx\nq\t0\tchr1\t1\t255\t2M1D3M\t*\t0\t0\tACGTA\tIIIII\tNH:i:1\nq\t0\n")
    report = load.load_study(spark, str(raw), str(study))
    assert rows(report, "*") == [("alignments", "S_1", 1, 6), ("annotation", "annotation", 1, 4), ("ref_sequences", "ref/genome.fa", 2, 7)]
    assert rows(read_table(spark, str(study), "chrom_sizes"), "chrom", "size") == [("chr1", 6), ("chr2", 1)]
    problems = rows(read_table(spark, str(study), "load_problems"), "table_name", "file", "problem")
    assert [(p[0], p[1]) for p in problems] == [("alignments", "S_1"), ("annotation", "a.gtf")]
    assert read_table(spark, str(study), "fastq_reads").count() == 0
    with pytest.raises(Exception, match="already exists"):
        load.load_study(spark, str(raw), str(study))
