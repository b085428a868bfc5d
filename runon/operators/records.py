"""Per-sample reports over alignment records: mapping summary, unmapped pairs,
fragment-length quantiles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runon.functions.columns import (
    DUPLICATE,
    FIRST_MATE,
    PAIRED,
    PROPER_PAIR,
    QC_FAIL,
    SECOND_MATE,
    SECONDARY,
    SUPPLEMENTARY,
    UNMAPPED,
    bit_set,
    bit_unset,
    tag_int,
)
from runon.operators.intervals import spread


def alignment_summary(alignments: DataFrame) -> DataFrame:
    """Per sample: records, templates, unique / multi / unmapped templates, flagged records, chrM share.

    Templates are summarised per (sample, qname) first, so the second
    aggregation sees one row per template. There are nearly as many as records, so records
    are dealt out by template before, and no task groups more than its share.
    """
    primary = bit_unset("flag", SECONDARY | SUPPLEMENTARY)
    mapped = bit_unset("flag", UNMAPPED)
    nh = F.col("nh")
    records = spread(alignments.select("sample", "qname", "flag", "rname", tag_int("tags", "NH").alias("nh")), "sample", "qname")
    per_template = records.groupBy("sample", "qname").agg(
        F.count(F.lit(1)).alias("_records"),
        F.bool_or(primary & mapped & (nh == 1)).alias("_unique"),
        F.bool_or(primary & mapped & (nh > 1)).alias("_multi"),
        F.count_if(primary).alias("_primary"),
        F.count_if(primary & ~mapped).alias("_primary_unmapped"),
        F.count_if(bit_set("flag", SECONDARY)).alias("_secondary"),
        F.count_if(bit_set("flag", DUPLICATE)).alias("_dup"),
        F.count_if(bit_set("flag", QC_FAIL)).alias("_qc"),
        F.count_if(mapped).alias("_mapped"),
        F.count_if(mapped & (F.col("rname") == "chrM")).alias("_chrm"),
    )
    agg = per_template.groupBy("sample").agg(
        F.sum("_records").alias("records"),
        F.count(F.lit(1)).alias("templates"),
        F.count_if(F.coalesce(F.col("_unique"), F.lit(False))).alias("unique_templates"),
        F.count_if(F.coalesce(F.col("_multi"), F.lit(False))).alias("multi_templates"),
        F.count_if((F.col("_primary") > 0) & (F.col("_primary") == F.col("_primary_unmapped"))).alias("unmapped_templates"),
        F.sum("_secondary").alias("secondary_records"),
        F.sum("_dup").alias("duplicate_records"),
        F.sum("_qc").alias("qcfail_records"),
        F.sum("_chrm").alias("_chrm"),
        F.sum("_mapped").alias("_mapped"),
    )
    return agg.select(
        "sample",
        *[F.col(c).cast("long").alias(c) for c in (
            "records", "templates", "unique_templates", "multi_templates", "unmapped_templates",
            "secondary_records", "duplicate_records", "qcfail_records",
        )],
        F.try_divide(F.col("_chrm").cast("double"), F.col("_mapped")).alias("chrm_share"),
    )


def unmapped_pairs(alignments: DataFrame) -> DataFrame:
    """(sample, qname, mate) of pairs whose two mates are both unmapped primary records."""
    rec = alignments.filter(
        bit_set("flag", PAIRED | UNMAPPED) & bit_unset("flag", SECONDARY | SUPPLEMENTARY)
    )
    per = rec.groupBy("sample", "qname").agg(
        F.bool_or(bit_set("flag", FIRST_MATE)).alias("_m1"),
        F.bool_or(bit_set("flag", SECOND_MATE)).alias("_m2"),
    )
    both = per.filter(F.col("_m1") & F.col("_m2"))
    return both.select("sample", "qname", F.explode(F.array(F.lit(1), F.lit(2))).alias("mate"))


def fragment_quantiles(alignments: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 10th, 50th and 90th percentiles of |tlen| of proper first mates per sample."""
    rec = alignments.filter(
        bit_set("flag", PAIRED | PROPER_PAIR | FIRST_MATE)
        & bit_unset("flag", UNMAPPED | SECONDARY | QC_FAIL | SUPPLEMENTARY)
        & (F.col("tlen") != 0)
    ).select("sample", F.abs("tlen").alias("v"))
    q = rec.groupBy("sample").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("v", [0.1, 0.5, 0.9], accuracy).alias("_q"),
    )
    return q.select(
        "sample",
        F.col("n").cast("long"),
        F.col("_q")[0].cast("double").alias("p10"),
        F.col("_q")[1].cast("double").alias("p50"),
        F.col("_q")[2].cast("double").alias("p90"),
    )
