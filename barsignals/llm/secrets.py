"""Secrets in versioned texts, scanned once per distinct text and rule version.

A ledger keeps, for every text by its SHA-256 (a blob) and every version of a rule, the spans that
the rule found. A new scan hashes all versions of all paths, scans only the pairs of blob and rule
version that the ledger lacks, appends them, and joins the findings back to every path.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barsignals.config import run_folder

LEDGER = "blob string, rule string, version int, spans array<struct<start:bigint,end:bigint>>"
FINDINGS = "array<struct<start:bigint,place:int,end:bigint,kind:string>>"
# Matches of a text that are worked on together, so that a text with very many takes no square of their time.
BLOCK = 256


@dataclass(frozen=True)
class Rule:
    """A kind of secret: its pattern, the group that must have `least` characters, and its version.

    Raise `version` whenever pattern or length change, and every blob is scanned anew for the rule.
    `hint` is a cheap pattern that every text with a finding matches.
    """
    kind: str
    pattern: str
    group: int
    least: int
    hint: str
    version: int = 1


RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6,
         r"(?i:password|passwd|secret|token|api_?key)"),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 20, "AKIA"),
    Rule("hex", r"[0-9a-f]{24,}", 0, 24, r"[0-9a-f]{24}"),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----", 0, 1, "PRIVATE KEY-----"),
    Rule("hub_token", r"gh[pousr]_[A-Za-z0-9]{36,}", 0, 40, r"gh[pousr]_[A-Za-z0-9]{36}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}", 0, 36, r"eyJ[A-Za-z0-9_-]{10}"),
)


def _blocks(found: Column) -> Column:
    """Numbers, from 0, of the blocks that hold all of `found`; the last may be empty."""
    return F.sequence(F.lit(0), F.floor(F.size(found) / BLOCK).cast("int"))


def _placed(found: Column) -> Column:
    """`start`, `end` and group `size` of matches (`gap` before, `match`, `group`), in blocks of `BLOCK`.

    Each match starts where the last one ended. Adding to an array copies it, so matches are added to
    their block and only whole blocks to the result; the time grows with their number, not its square.
    """
    span = "struct<start:bigint,end:bigint,size:bigint>"
    last = lambda xs: F.try_element_at(xs, F.lit(-1))

    def add_block(blocks: Column, i: Column) -> Column:
        def add(done: Column, x: Column) -> Column:
            start = F.coalesce(last(done)["end"], last(last(blocks))["end"], F.lit(0)) + F.length(x["gap"])
            return F.concat(done, F.array(F.struct(
                start.cast("long").alias("start"), (start + F.length(x["match"])).cast("long").alias("end"),
                F.length(x["group"]).cast("long").alias("size"))))

        block = F.slice(found, i * BLOCK + 1, F.lit(BLOCK))
        return F.concat(blocks, F.array(F.aggregate(block, F.from_json(F.lit("[]"), f"array<{span}>"), add)))

    return F.aggregate(_blocks(found), F.from_json(F.lit("[]"), f"array<array<{span}>>"), add_block)


def find(text: Column, rule: Rule) -> Column:
    """Start and end (code points, end exclusive) of the rule's matches, leftmost first, none overlapping.

    The text between matches gives their places: cutting at the pattern leaves one part before
    each match, so a match starts after the parts and matches before it.
    """
    matches = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0))
    groups = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(rule.group))
    found = F.arrays_zip(F.slice(F.split(text, rule.pattern, -1), F.lit(1), F.size(matches)).alias("gap"),
                         matches.alias("match"), groups.alias("group"))
    placed = F.flatten(F.get(F.transform(F.array(found), _placed), F.lit(0)))
    spans = F.transform(F.filter(placed, lambda x: x["size"] >= rule.least),
                        lambda x: F.struct(x["start"].alias("start"), x["end"].alias("end")))
    return F.when(text.rlike(rule.hint), spans).otherwise(F.from_json(F.lit("[]"), "array<struct<start:bigint,end:bigint>>"))


def blob_of(text: Column) -> Column:
    """The content address of a text; null counts as empty."""
    return F.sha2(F.coalesce(text, F.lit("")), 256)


def scan_unseen(versions: DataFrame, ledger: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """New ledger rows for the pairs of blob and rule version that `ledger` lacks.

    `versions` has a column `text` with every version of every path. Equal texts are scanned once,
    after they met in a shuffle that carries one copy from each task.
    """
    blobs = versions.select(blob_of(F.col("text")).alias("blob"), F.coalesce("text", F.lit("")).alias("text"))
    blobs = blobs.groupBy("blob").agg(F.first("text").alias("text"))
    seen = ledger.groupBy("blob").agg(F.collect_set(F.concat_ws(" ", "rule", "version")).alias("seen"))
    unseen = [F.when(~F.coalesce(F.array_contains("seen", f"{r.kind} {r.version}"), F.lit(False)),
                     F.struct(F.lit(r.kind).alias("rule"), F.lit(r.version).alias("version"), find(F.col("text"), r).alias("spans")))
              for r in rules]
    scanned = blobs.join(seen, "blob", "left").select("blob", F.explode(F.array_compact(F.array(*unseen))).alias("new"))
    return scanned.select("blob", "new.*")


def update_ledger(spark: SparkSession, versions: DataFrame, folder: str | None = None,
                  rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Append to the ledger in `folder` what `versions` adds, and return the whole ledger.

    Without a folder a new ledger starts under the shared checkpoint folder. A scan that stops
    halfway leaves the ledger as it was; the same scan twice adds nothing the second time.
    """
    ledger = spark.createDataFrame([], LEDGER)
    if folder is None:
        folder = run_folder(spark, "secret-ledger")
    else:
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
        if path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path):
            ledger = spark.read.schema(LEDGER).parquet(folder)
    scan_unseen(versions, ledger, rules).write.mode("append").parquet(folder)
    return spark.read.schema(LEDGER).parquet(folder)


def findings(versions: DataFrame, ledger: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """`versions` with a column `findings`: the spans of its text by current rules, in text order.

    Each has `start`, `place` (the rule's place in `rules`), `end` and `kind`. Needs a column
    `text`; a column `findings` that is there already is replaced. All rows stay, repeated ones too.
    """
    current = F.array(*(F.struct(F.lit(r.kind).alias("kind"), F.lit(r.version).alias("version")) for r in rules))
    place = F.array_position(current, F.struct(F.col("rule").alias("kind"), F.col("version").alias("version"))).cast("int")
    hits = ledger.where(F.size("spans") > 0).select("blob", "rule", place.alias("place"), "spans").where("place > 0")
    spans = F.transform("spans", lambda x: F.struct(x["start"].alias("start"), F.col("place"), x["end"].alias("end"),
                                                    F.col("rule").alias("kind")))
    hits = hits.groupBy("blob").agg(F.array_sort(F.flatten(F.collect_set(spans))).cast(FINDINGS).alias("found"))
    rows = versions.select(F.struct(*(F.col(f"`{c}`") for c in versions.columns if c != "findings")).alias("row"),
                           blob_of(F.col("text")).alias("blob"))
    none = F.from_json(F.lit("[]"), FINDINGS)
    return rows.join(hits, "blob", "left").select("row.*", F.coalesce("found", none).alias("findings"))


def redact(text: Column, found: Column, mark: str = "[secret]") -> Column:
    """`text` with every found span replaced by `mark`; spans that overlap give one mark."""
    done = lambda blocks: F.coalesce(F.try_element_at(blocks, F.lit(-1))["done"], F.lit(0).cast("long"))
    part = lambda x, start, end: F.substring(x, (start + 1).cast("int"), (end - start).cast("int"))

    def cut(state: Column, x: Column) -> Column:
        before = part(state["text"], state["done"] - state["first"], x["start"] - state["first"])
        return F.struct(F.when(x["start"] >= state["done"], F.concat(state["out"], before, F.lit(mark))).otherwise(state["out"]).alias("out"),
                        F.greatest(state["done"], x["end"]).alias("done"), state["first"].alias("first"), state["text"].alias("text"))

    def cut_block(blocks: Column, i: Column) -> Column:
        spans = F.slice(found, i * BLOCK + 1, F.lit(BLOCK))
        end = F.coalesce(F.array_max(F.transform(spans, lambda x: x["end"])), F.lit(0))
        start = F.struct(F.lit("").alias("out"), done(blocks).alias("done"), done(blocks).alias("first"), part(text, done(blocks), end).alias("text"))
        made = F.aggregate(spans, start, cut, lambda state: F.struct(state["out"].alias("out"), state["done"].alias("done")))
        return F.concat(blocks, F.array(made))

    joined = lambda blocks: F.concat(F.array_join(F.transform(blocks, lambda x: x["out"]), ""), part(text, done(blocks), F.length(text)))
    clean = F.aggregate(_blocks(found), F.from_json(F.lit("[]"), "array<struct<out:string,done:bigint>>"), cut_block, joined)
    return F.when(F.size(found) == 0, text).otherwise(clean)


def without_secrets(spark: SparkSession, docs: DataFrame, folder: str | None = None) -> DataFrame:
    """`docs` with secrets cut out of `text`, and `n_chars`, where there is one, counted anew for changed texts.

    No row is dropped. Null and empty texts stay as they are.
    """
    found = findings(docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("doc"), "text"),
                     update_ledger(spark, docs.select("text"), folder))
    clean = redact(F.col("text"), F.col("findings"))
    kept = {c: F.col("doc")[c] for c in docs.columns} | {"text": clean}
    if "n_chars" in docs.columns:
        kept["n_chars"] = F.when(F.size("findings") > 0, F.length(clean).cast("long")).otherwise(F.col("doc")["n_chars"])
    return found.select(*(value.alias(name) for name, value in kept.items()))
