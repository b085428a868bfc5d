"""Files written and read back: order, columns and values."""

from pyspark.sql import functions as F

from runon.plans import regions
from runon.sources.bed import BED3, BED6, read_bed
from runon.sources.fastq import read_fastq


def lines(spark, path):
    """Lines of all part files in name order."""
    text = spark.read.text(path).select("value", F.input_file_name().alias("file"), F.monotonically_increasing_id().alias("nth"))
    return [r["value"] for r in text.orderBy("file", "nth").collect()]


def test_region_files_read_back(spark, odd, tmp_path):
    regions.write_region_sets(spark, odd, str(tmp_path))
    sets = regions.build_region_sets(spark, odd)
    columns = {"deserts": BED3, "genes": BED6, "promoters": (*BED6, "transcript")}
    for name, names in columns.items():
        got = read_bed(spark, str(tmp_path / f"{name}.bed"), names, "*")
        want = sets.where(F.col("region_set") == name).withColumn("strand", F.nullif("strand", F.lit(".")))
        assert got.where("problem IS NOT NULL").count() == 0 and len(lines(spark, str(tmp_path / f"{name}.bed"))[0].split("\t")) == len(names)
        keys = [c for c in names if c != "score"]
        source = {"name": "gene_id", "transcript": "transcript_id"}
        assert sorted(got.select(keys).collect(), key=str) == sorted(want.select([source.get(c, c) for c in keys]).collect(), key=str)
