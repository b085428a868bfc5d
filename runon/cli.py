"""Command line for the workflow steps that write files.

    python -m runon.cli regions  --data STUDY --out OUT   # five BED files
    python -m runon.cli counts   --data STUDY --out OUT   # strandedness + four wide count tables
    python -m runon.cli filter   --data STUDY --out OUT   # filtered body counts + selection funnel
    python -m runon.cli tracks   --data STUDY --out OUT   # coverage and 5' bedGraph tracks per sample
    python -m runon.cli report   --data STUDY --out OUT   # results, MA table, summary, PCA
    python -m runon.cli reads    --data STUDY --out OUT   # trimmed reads, QC, adapters, reads without rRNA and how many were dropped
    python -m runon.cli map      --data STUDY --out OUT   # reads placed on the genome, sorted, with a report per sample
    python -m runon.cli workflow --data STUDY --out OUT   # from raw reads to BED files and count tables, resumable
    python -m runon.cli load     --data RAW --out STUDY   # study tables from FASTA, FASTQ, GTF, BED, CSV and SAM files
    python -m runon.cli compare  --data COUNTS --out OUT  # tests of pairs of conditions, from wide count tables

``report`` and ``compare`` take the samples to leave out (``--exclude A B``) and the conditions
to compare (``--pair CASE CONTROL``, for ``compare`` several times; every pair by default).

Without ``--local`` the session comes from the environment (spark-submit);
``--local N`` starts a local session with N cores.
"""

from __future__ import annotations

import argparse
import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _write_table(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").parquet(path)


def regions(spark: SparkSession, data: str, out: str) -> None:
    from runon.plans.regions import write_region_sets

    write_region_sets(spark, data, os.path.join(out, "regions"))


def counts(spark: SparkSession, data: str, out: str) -> None:
    from runon.plans.study import Study

    study = Study(spark, data)
    _write_table(study.strandedness, os.path.join(out, "strandedness"))
    _write_region_counts(study.count_all(), out)


def _write_region_counts(table: DataFrame, out: str) -> None:
    """The four region sets' counts as wide tables."""
    from runon.session import stored
    from runon.sources.sinks import write_counts

    table = stored(table, "region-counts")
    names = sorted(r[0] for r in table.select("sample").distinct().collect())
    keys = {
        "long_gene_ends": ["chrom", "start", "end", "gene_id", "score", "strand"],
        "deserts": ["chrom", "start", "end"],
        "promoters": ["chrom", "start", "end", "gene_id", "score", "strand", "transcript_id"],
        "bodies": ["chrom", "start", "end", "gene_id", "score", "strand", "transcript_id"],
    }
    header = ["chr", "start", "end", "name", "score", "strand", "transcript_id"]
    for name, cols in keys.items():
        part = table.filter(F.col("region_set") == name).withColumn("score", F.lit(None).cast("string"))
        write_counts(part, cols, names, os.path.join(out, "counts", name), header[: len(cols)])


def filter_bodies(spark: SparkSession, data: str, out: str) -> None:
    from runon.plans.counts import Selection
    from runon.plans.study import Study
    from runon.sources.sinks import write_counts

    sel = Selection(Study(spark, data, share_counts=("promoters", "bodies")))
    kept = sel.filtered_counts()
    names = sorted(r[0] for r in kept.select("sample").distinct().collect())
    kept = kept.withColumn("score", F.lit(None).cast("string"))
    write_counts(kept, ["chrom", "start", "end", "gene_id", "score", "strand"], names, os.path.join(out, "filtered_bodies"),
                 ["chr", "start", "end", "name", "score", "strand"])
    _write_table(sel.funnel(), os.path.join(out, "selection_funnel"))


def tracks(spark: SparkSession, data: str, out: str) -> None:
    from runon.plans.tracks import write_tracks

    write_tracks(spark, data, os.path.join(out, "tracks"))


def report(spark: SparkSession, data: str, out: str, exclude: Sequence[str] = (), pairs: Sequence[Sequence[str]] = ()) -> None:
    from runon.operators import model
    from runon.plans.analysis import CASE, CONTROL, Analysis
    from runon.plans.study import Study

    if len(pairs) > 1:
        raise ValueError("a report is about one pair of conditions")
    case, control = pairs[0] if pairs else (CASE, CONTROL)
    analysis = Analysis(Study(spark, data, share_counts=True), case, control, exclude=tuple(exclude))
    res = analysis.results()
    _write_table(res, os.path.join(out, "results"))
    _write_table(model.ma_table(res), os.path.join(out, "ma_table"))
    _write_table(model.regulation_summary(res), os.path.join(out, "regulation_summary"))
    _write_table(analysis.pca(), os.path.join(out, "sample_pca"))


def reads(spark: SparkSession, data: str, out: str) -> None:
    from runon.operators import reads as ops
    from runon.plans.reads import RRNA, Reads
    from runon.sources import fastq
    from runon.sources.sinks import write_reads

    r = Reads(spark, data)
    _write_table(fastq.quarantine(r.records, r.run_table), os.path.join(out, "quarantine"))
    kept, adapters = r.trimmed()
    _write_table(adapters, os.path.join(out, "adapters"))
    write_reads(kept, os.path.join(out, "trimmed"))
    _write_table(ops.read_qc(kept), os.path.join(out, "read_qc"))
    depleted, marks = ops.deplete_rrna(kept, r.sequences(RRNA))
    write_reads(depleted, os.path.join(out, "depleted"))
    left = depleted.groupBy("sample").agg(F.count("*").alias("kept"))
    report = marks.groupBy("sample").agg(F.count("*").alias("reads")).join(left, "sample", "left").fillna(0)
    _write_table(report.select("sample", "kept", (F.col("reads") - F.col("kept")).alias("dropped")), os.path.join(out, "rrna_report"))


def map_step(spark: SparkSession, data: str, out: str) -> None:
    from runon.plans.reads import write_mapping

    write_mapping(spark, data, out)


def workflow(spark: SparkSession, data: str, out: str) -> None:
    """Raw reads to region files and count tables."""
    from runon.plans.reads import fastq_to_counts

    regions(spark, data, out)
    _write_region_counts(fastq_to_counts(spark, data), out)


def load(spark: SparkSession, data: str, out: str) -> None:
    from runon.plans.load import load_study

    _write_table(load_study(spark, data, out), os.path.join(out, "load_report.parquet"))


def compare(spark: SparkSession, data: str, out: str, exclude: Sequence[str] = (), pairs: Sequence[Sequence[str]] = ()) -> None:
    from runon.plans.contrasts import compare_count_files, write_contrasts

    write_contrasts(compare_count_files(spark, data, exclude, list(map(tuple, pairs)) or None), out)


STEPS = {
    "regions": regions, "counts": counts, "filter": filter_bodies, "tracks": tracks, "report": report, "reads": reads,
    "load": load, "compare": compare, "map": map_step, "workflow": workflow,
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="runon", description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("step", choices=sorted(STEPS))
    parser.add_argument("--data", required=True, help="folder of the study's Parquet tables, or of the files to start from")
    parser.add_argument("--out", required=True, help="output folder")
    parser.add_argument("--local", type=int, default=None, help="run a local session with this many cores")
    parser.add_argument("--exclude", nargs="+", metavar="SAMPLE", help="samples to leave out of report and compare")
    parser.add_argument("--pair", nargs=2, action="append", metavar=("CASE", "CONTROL"), help="conditions to compare")
    args = parser.parse_args(argv)
    chosen = {k: v for k, v in {"exclude": args.exclude, "pairs": args.pair}.items() if v}
    if chosen and args.step not in ("report", "compare"):
        parser.error("--exclude and --pair are for report and compare")
    if args.local:
        from runon.session import local_session

        spark = local_session(cores=args.local)
    else:
        spark = SparkSession.builder.appName(f"runon-{args.step}").getOrCreate()
    STEPS[args.step](spark, args.data, args.out, **chosen)


if __name__ == "__main__":
    main()
