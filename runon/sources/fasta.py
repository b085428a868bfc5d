"""Sequences from FASTA text, in chunks with their offsets."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from runon.session import stored
from runon.sources.lines import text_lines

CHUNK = 10_000
_PIECE = "file string, block long, segment long, name string, start long, seq string"


def _pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Join lines into pieces of at least CHUNK bases, or the rest of a sequence.

    A segment is what one task reads of one sequence. Segment 0 of a block continues
    the sequence of the block before, so it has no name.
    """
    of, segment, name, start, held, size = None, 0, None, 0, [], 0
    for batch in batches:
        out = []
        for file, block, line in zip(batch["file"], batch["block"], batch["value"]):
            header = line.startswith(">")
            if header or (file, block) != of:
                if of and (held or name is not None and not start):
                    out.append((*of, segment, name, start, "".join(held)))
                segment = segment + 1 if (file, block) == of else int(header)
                of, name, start, held, size = (file, block), None, 0, [], 0
            if header:
                name = (line[1:].split(maxsplit=1) or [""])[0]
            elif line:
                held.append(line)
                size += len(line)
                if size >= CHUNK:
                    out.append((*of, segment, name, start, "".join(held)))
                    start, held, size = start + size, [], 0
        yield pd.DataFrame(out, columns=["file", "block", "segment", "name", "start", "seq"])
    if of and (held or name is not None and not start):
        yield pd.DataFrame([(*of, segment, name, start, "".join(held))], columns=["file", "block", "segment", "name", "start", "seq"])


def read_fasta(spark: SparkSession, path: str, names: str = "*.{fa,fasta,fa.gz,fasta.gz}") -> DataFrame:
    """``(path, contig, offset, seq, problem)``: every sequence in chunks of 10,000 bases.

    ``contig`` is the first word of the header. Large files are read by several tasks; the
    offset of what a task reads is the sum of the lengths before it. A header without bases, a
    sequence without name, and bases before the first header come back with a ``problem``.
    """
    pieces = stored(text_lines(spark, path, names).mapInPandas(_pieces, _PIECE), "fasta")
    in_file = Window.partitionBy("file").orderBy("block", "segment")
    before = Window.partitionBy("file", "number").orderBy("block", "segment").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("file", "number")
    segments = (
        pieces.groupBy("file", "block", "segment")
        .agg(F.max("name").alias("name"), F.sum(F.length("seq")).alias("size"))
        .withColumn("number", F.count("name").over(in_file))
        .withColumn("contig", F.max("name").over(whole))
        .withColumn("first", F.coalesce(F.sum("size").over(before), F.lit(0)))
        .withColumn("total", F.sum("size").over(whole))
    )
    placed = pieces.drop("name").join(segments.drop("name", "size"), ["file", "block", "segment"])
    at = F.col("first") + F.col("start")
    end = F.greatest(at + F.length("seq") - 1, at)
    cut = placed.withColumn("at", at).withColumn("chunk", F.explode(F.sequence(F.floor(at / CHUNK), F.floor(end / CHUNK))))
    begin = F.greatest(F.col("chunk") * CHUNK - F.col("at"), F.lit(0))
    part = F.substring("seq", begin + 1, (F.col("chunk") + 1) * CHUNK - F.col("at") - begin)
    parts = F.array_sort(F.collect_list(F.struct("at", part.alias("part"))))
    problem = (
        F.when(F.col("contig").isNull(), "bases before the first header")
        .when(F.col("contig") == "", "sequence without name")
        .when(F.col("total") == 0, F.concat(F.lit("sequence without bases: "), "contig"))
    )
    return cut.groupBy("file", "number", "contig", "total", "chunk").agg(parts.alias("parts")).select(
        F.col("file").alias("path"),
        "contig",
        (F.col("chunk") * CHUNK).alias("offset"),
        F.array_join(F.col("parts.part"), "").alias("seq"),
        problem.alias("problem"),
    )
