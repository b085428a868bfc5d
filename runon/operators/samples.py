"""Sample and run metadata: design from names, study profiles, file names,
archive paths, download state and FASTQ file discovery."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Deletions, in order, that reduce a sample name to its condition: a trailing
# replicate number, a trailing 'repN', a leading accession and a leading number.
CONDITION_DELETIONS = (r"_[0-9]*$", r"_rep[0-9]*$", r"^[A-Z]{3}[0-9]+_", r"^[0-9]+_")
# The batch is the last token of the condition.
BATCH_PATTERN = r"[^_][A-Za-z0-9]+$"


def condition_of(name: Column) -> Column:
    out = name
    for pattern in CONDITION_DELETIONS:
        out = F.regexp_replace(out, pattern, "")
    return out


def derive_design(samples: DataFrame) -> DataFrame:
    """Condition and batch of each distinct ``sample`` from its name."""
    named = samples.select("sample").distinct().withColumn("condition", condition_of(F.col("sample")))
    batch = F.regexp_extract(F.col("condition"), BATCH_PATTERN, 0)
    return named.withColumn("batch", F.when(batch != "", batch))


def first_lines(run_table: DataFrame, key: str) -> DataFrame:
    """The line with the smallest ``row_order`` of each ``key`` (repeated lines are copies)."""
    cols = [c for c in run_table.columns if c != key]
    first = run_table.groupBy(key).agg(F.min_by(F.struct(*cols), F.col("row_order")).alias("_f"))
    return first.select(key, "_f.*")


def study_profile(run_table: DataFrame) -> DataFrame:
    """Layout and organism of each study from its first run-table line, normalised."""
    first = first_lines(run_table, "study")
    layout = F.upper(F.trim(F.col("library_layout")))
    organism = F.lower(F.regexp_replace(F.trim(F.col("organism")), r"\s+", "_"))
    return first.select("study", layout.alias("layout"), organism.alias("organism"), (layout == "PAIRED").alias("paired"))


ENTITIES = (("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&#39;", "'"), ("&nbsp;", " "), ("&amp;", "&"))


def _text(html: Column) -> Column:
    """Cell text: tags removed, the common entities decoded, outer white space trimmed."""
    out = F.regexp_replace(html, r"<[^>]*>", "")
    for entity, char in ENTITIES:
        out = F.replace(out, F.lit(entity), F.lit(char))
    return F.regexp_replace(out, r"^[\s\u00a0]+|[\s\u00a0]+$", "")


def extract_sample_titles(pages: DataFrame) -> DataFrame:
    """Accession and title of every sample row of each study's latest page.

    A row's first cell must read 'NSM' followed by digits; the first row of
    an accession wins.
    """
    latest = pages.groupBy("study").agg(F.max_by("html", "fetched_at").alias("html"))
    rows = latest.select("study", F.posexplode(F.regexp_extract_all("html", F.lit(r"(?is)<tr[^>]*>(.*?)</tr>"), 1)).alias("row_no", "row"))
    cells = rows.withColumn("cells", F.regexp_extract_all("row", F.lit(r"(?is)<t[dh][^>]*>(.*?)</t[dh]>"), 1))
    cells = cells.filter(F.size("cells") >= 2).select(
        "study", "row_no", _text(F.col("cells")[0]).alias("accession"), _text(F.col("cells")[1]).alias("title")
    )
    cells = cells.filter(F.col("accession").rlike(r"^NSM[0-9]+$"))
    w = Window.partitionBy("study", "accession").orderBy("row_no")
    return cells.withColumn("_r", F.row_number().over(w)).filter("_r = 1").select("study", "accession", "title")


def sample_names(run_table: DataFrame, titles: DataFrame) -> DataFrame:
    """File-safe name per sample: accession plus the page title, else run-table fields."""
    first = first_lines(run_table.drop("run"), "sample_accession") if "run" in run_table.columns else first_lines(run_table, "sample_accession")
    fallback = F.concat_ws("_", "treatment", "time_point", "replicate")
    title = titles.groupBy("accession").agg(F.first("title").alias("_title"))
    joined = first.join(title, first["sample_accession"] == title["accession"], "left")
    label = F.coalesce(F.col("_title"), fallback)
    name = F.regexp_replace(F.concat(F.col("sample_accession"), F.lit("_"), label), r"[/:]", "")
    return joined.select("sample_accession", name.alias("name"))


def run_layouts(run_table: DataFrame) -> DataFrame:
    """Each run's layout from its first line, trimmed and upper-cased."""
    first = first_lines(run_table, "run")
    return first.select("run", "sample_accession", F.upper(F.trim("library_layout")).alias("layout"), "row_order")


def run_manifest(run_table: DataFrame) -> DataFrame:
    """Candidate archive paths in retry order for every file of every run."""
    runs = run_layouts(run_table)
    mates = F.when(F.col("layout") == "SINGLE", F.array(F.lit(0))).otherwise(F.array(F.lit(1), F.lit(2)))
    files = runs.select("run", F.explode(mates).alias("mate"))
    file_name = F.when(F.col("mate") == 0, F.concat("run", F.lit(".fastq.gz"))).otherwise(
        F.concat("run", F.lit("_"), F.col("mate").cast("string"), F.lit(".fastq.gz"))
    )
    prefix = F.substring("run", 1, 6)
    last1 = F.substring("run", -1, 1)
    last2 = F.substring("run", -2, 2)
    paths = F.array(
        F.concat_ws("/", F.lit("/vol1/fastq"), prefix, F.concat(F.lit("00"), last1), "run", file_name),
        F.concat_ws("/", F.lit("/vol1/fastq"), prefix, F.concat(F.lit("0"), last2), "run", file_name),
        F.concat_ws("/", F.lit("/vol1/fastq"), prefix, "run", file_name),
    )
    out = files.select("run", "mate", F.posexplode(paths).alias("priority", "path"))
    return out.select("run", "mate", (F.col("priority") + 1).cast("int").alias("priority"), "path")


def file_status(transfer_log: DataFrame) -> DataFrame:
    """Per (run, mate): distinct attempts, success, first/last start and the latest status."""
    log = transfer_log.dropDuplicates(["event_id"])
    return log.groupBy("run", "mate").agg(
        F.count_distinct("event_id").alias("attempts"),
        F.bool_or(F.coalesce(F.col("exit_status") == 0, F.lit(False))).alias("succeeded"),
        F.min("started_at").alias("first_started_at"),
        F.max("started_at").alias("last_started_at"),
        F.max_by("exit_status", F.struct("started_at", "event_id")).alias("last_exit_status"),
    )


def pending_runs(run_table: DataFrame, transfer_log: DataFrame) -> DataFrame:
    """Expected run files without a successful download, with attempt history."""
    expected = run_manifest(run_table).select("run", "mate").distinct()
    status = file_status(transfer_log)
    joined = expected.join(status, ["run", "mate"], "left").filter(~F.coalesce(F.col("succeeded"), F.lit(False)))
    samples = run_layouts(run_table).select("run", "sample_accession")
    return joined.join(samples, "run", "left").select(
        "sample_accession",
        "run",
        F.col("mate").cast("int").alias("mate"),
        F.coalesce(F.col("attempts"), F.lit(0)).cast("long").alias("attempts"),
        F.col("last_exit_status").cast("int").alias("last_exit_status"),
    )


def sample_catalog(run_table: DataFrame, names: DataFrame) -> DataFrame:
    """One row per sample: name, study profile and its runs in order of first appearance."""
    runs = run_table.groupBy("sample_accession", "run").agg(F.min("row_order").alias("_o"))
    run_lists = runs.groupBy("sample_accession").agg(F.array_sort(F.collect_list(F.struct("_o", "run"))).alias("_r"))
    first = first_lines(run_table.drop("run"), "sample_accession").select("sample_accession", "study")
    profile = study_profile(run_table)
    return (
        first.join(names, "sample_accession", "left")
        .join(profile, "study", "left")
        .join(run_lists, "sample_accession", "left")
        .select(
            "sample_accession",
            "name",
            "study",
            "layout",
            "organism",
            "paired",
            F.transform("_r", lambda r: r["run"]).alias("runs"),
        )
    )


def discover_samples(paths: DataFrame) -> DataFrame:
    """Samples and mates present as FASTQ files; a top-level file wins over one in 'other/'."""
    files = paths.select("path").distinct()
    base = F.regexp_replace(F.regexp_extract("path", r"([^/]+)$", 1), r"\.fastq\.gz$", "")
    suffix = F.regexp_extract(base, r"_(R?[12])$", 1)
    top = F.col("path").rlike(r"^fastq/[^/]+$")
    parsed = files.select(
        "path",
        F.when(suffix != "", F.regexp_replace(base, r"_R?[12]$", "")).otherwise(base).alias("sample"),
        F.when(suffix != "", F.substring(suffix, -1, 1).cast("int")).otherwise(F.lit(0)).alias("mate"),
        top.alias("_top"),
    )
    per = parsed.groupBy("sample", "mate").agg(
        F.max_by("path", F.struct(F.col("_top"), F.col("path"))).alias("path"),
    )
    selected = parsed.groupBy("sample").agg(F.bool_or("_top").alias("selected"))
    return per.join(selected, "sample").select("sample", F.col("mate").cast("int"), "path", "selected")
