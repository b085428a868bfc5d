"""Reading SAM text."""

from runon.sources.alignments import read_sam


def test_all_tags_of_a_record_are_read(spark, tmp_path):
    # Made-up records: one with very many tags, one without any.
    tags = [f"X{i}:i:{i}" for i in range(1500)]
    fields = ["r", "0", "chr1", "5", "60", "4M", "*", "0", "0", "ACGT", "IIII"]
    (tmp_path / "s1.sam").write_text("@HD\tVN:1.6\n" + "\t".join(fields + tags) + "\n" + "\t".join(fields) + "\n")
    got = [r["tags"] for r in read_sam(spark, str(tmp_path / "s1.sam")).collect()]
    assert got == ["\t".join(tags), ""]
